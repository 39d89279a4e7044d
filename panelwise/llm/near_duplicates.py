"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

1. Every text becomes its set of five-word shingles, hashed with one function;
   the k smallest hashes are its sketch.  Texts with equal sets form one class
   and go on as a single row, so thousands of copies cost as much as one.
2. Inverted lists of the retained values propose pairs.  A similar pair shares
   at least half of its sketch values with overwhelming probability, so only
   the rarest half of each sketch is listed: a passage that many otherwise
   different texts share ends up in the other half and proposes nothing.
3. Each list is first compared with its most central member only, the one
   whose values are the most common: a linear number of pairs, which links most
   of a large family.  The sketch of the union of two sets estimates their
   similarity and drops clear misses; the rest is decided on the full sets.
4. Members around one centre that are still apart are compared with each other
   inside the join, which passes on links only, never the pairs it looks at.
   Sizes and the number of shingles that nobody else has rule most pairs out first.
   A large family is dealt into parts, and every two parts meet in a task of their own.
5. Linked classes are merged into components.

Misses are possible only where two linked sets share fewer than half of their
32 smallest hashes: below one in a million at the threshold for each pair.

Defined results: texts without words are linked with nothing; rows with a NULL
id are linked with nothing and kept; rows that repeat an id share its verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from panelwise.llm.components import components
from panelwise.llm.shingles import shingle_set
from panelwise.sources.storage import pin

SKETCH = 32
#: Pairs whose estimated similarity is below this are dropped without a look at the full sets.
LEAST_ESTIMATE = 0.5
#: Members of a family in one part, about.
PART_MEMBERS = 500

_SET = [StructField("n", LongType()), StructField("digest", BinaryType())]
_SKETCHED = StructType([*_SET, StructField("values", ArrayType(LongType(), False))])


def _sets(texts: pd.Series, kept: int | None) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingle_set(text)
        rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), found[:kept]))
    return pd.DataFrame(rows, columns=_SKETCHED.names)


@F.pandas_udf(_SKETCHED)
def _sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield _sets(texts, SKETCH)


@F.pandas_udf(_SKETCHED)
def _full_set(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield _sets(texts, None)


def _similar(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def _listed(classes: DataFrame) -> DataFrame:
    """``(node, value, weight)``: the rarest half of each sketch, without values nobody shares."""
    postings = classes.select("node", F.size("values").alias("k"), F.explode("values").alias("value"))
    shared = postings.groupBy("value").agg(F.count(F.lit(1)).alias("freq")).where("freq > 1")
    ranked = (postings.join(shared, "value").groupBy("node", "k")
              .agg(F.sort_array(F.collect_list(F.struct("freq", "value"))).alias("common"),
                   F.sum("freq").alias("weight")))
    # values of its own come first in the order of rarity and use up places of the half
    places = F.floor(F.col("k") / 2) + 1 - (F.col("k") - F.size("common"))
    return (ranked.where(places > 0)
            .select("node", "weight", F.explode(F.slice("common", 1, places.cast("int"))).alias("at"))
            .select("node", "weight", F.col("at.value").alias("value")))


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets are similar enough."""
    left = full.select(F.col("node").alias("a"), F.col("values").alias("va"))
    right = full.select(F.col("node").alias("b"), F.col("values").alias("vb"))
    shared = F.size(F.array_intersect("va", "vb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(shared, F.size("va"), F.size("vb"), percent)).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` per row; texts link at ``percent`` similarity."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = pin(rows.select("id", _sketch("text").alias("s")).select("id", "s.*"))
    classes = pin(sketched.where("n > 0 and id is not null").groupBy("digest")
                  .agg(F.min("id").alias("node"), F.first("n").alias("n"),
                       F.first("values").alias("values")))
    listed = pin(_listed(classes))

    # full sets of the classes that share enough to be in a list
    members = listed.select("node").distinct()
    full = pin(rows.join(members, rows["id"] == members["node"], "left_semi")
               .select(F.col("id").alias("node"), _full_set("text").alias("s"))
               .select("node", "s.*").dropDuplicates(["node", "digest"]))

    centres = listed.groupBy("value").agg(F.max(F.struct("weight", "node")).alias("top"))
    families = pin(listed.join(centres, "value")
                   .select(F.col("top.node").alias("centre"), "node").distinct())
    pairs = (families.where("node <> centre")
             .select(F.col("node").alias("a"), F.col("centre").alias("b")))
    sketches = classes.select("node", "values")
    both = (pairs.join(sketches.toDF("a", "va"), "a").join(sketches.toDF("b", "vb"), "b"))
    union = F.slice(F.sort_array(F.array_union("va", "vb")), 1, SKETCH)
    estimate = F.size(F.array_intersect(union, F.array_intersect("va", "vb"))) / F.size(union)
    links = pin(_confirmed(both.where(estimate >= LEAST_ESTIMATE).select("a", "b"), full, percent))
    found = components(links)

    # families that still hold several components: what no other set has cannot be shared
    grouped = (families.join(found, families["node"] == found["vertex"], "left")
               .select("centre", "node", F.coalesce("root", "node").alias("root")))
    mixed = (grouped.groupBy("centre").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("centre"))
    alone = (full.select("node", F.explode("values").alias("shingle")).groupBy("shingle")
             .agg(F.count(F.lit(1)).alias("freq"), F.min("node").alias("node"))
             .where("freq = 1").groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    bounded = (full.join(alone, "node", "left")
               .select("node", "n", "values", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"))
               .where(_similar(F.col("common"), F.col("n"), F.col("common"), percent)))
    grouped = pin(grouped.join(mixed, "centre", "left_semi").join(bounded, "node"))
    parts = grouped.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / PART_MEMBERS).alias("parts"))
    dealt = (grouped.join(parts, "centre").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("last", F.col("parts") - 1))
    one, two = (dealt.select("centre", *cell, *[F.col(c).alias(f"{c}_{side}") for c in
                                                ("node", "root", "n", "common", "values")])
                for side, cell in (("a", (F.col("part").alias("low"), F.explode(F.sequence("part", "last")).alias("high"))),
                                   ("b", (F.explode(F.sequence(F.lit(0).cast("long"), "part")).alias("low"),
                                          F.col("part").alias("high")))))
    possible = _similar(F.least("common_a", "common_b"), F.col("n_a"), F.col("n_b"), percent)
    shared = F.size(F.array_intersect("values_a", "values_b"))
    once = (one["low"] < one["high"]) | (F.col("node_a") < F.col("node_b"))
    more = (one.join(two, (one["centre"] == two["centre"]) & (one["low"] == two["low"]) & (one["high"] == two["high"])
                     & once & (F.col("root_a") != F.col("root_b")) & possible
                     & _similar(shared, F.col("n_a"), F.col("n_b"), percent))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    found = components(links.union(more))

    # classes take the smallest id of their component, rows that of their class
    named = (classes.join(found, classes["node"] == found["vertex"], "left")
             .select("digest", F.coalesce("root", "node").alias("component_id")))
    linked = sketched.select("id", "n", "digest").join(named, "digest", "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return linked.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                         component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id."""
    verdicts = near_duplicates(docs, percent, id_column, text_column)
    dropped = verdicts.where(~F.col("kept")).select(F.col(id_column).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")

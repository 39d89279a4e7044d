"""Audit of filters that overlap: what each removes, in every order they could run in.

Five filters look at a text: A fewer than 200 words, B fewer than half of the words
distinct, C more than 3 % capital letters, D a symbol of markup or code, E equal to the
text of a smaller id.  Whether E fails depends on all other documents, so the audit runs
as a stream that corrects itself:

1. Each micro-batch measures its texts and joins their labels.  Equal texts that arrive
   together are combined before they are shuffled, so a text with a third of all rows
   reaches its state as a few rows.
2. The state of a text holds its smallest id and what that document counts for.  When a
   smaller id arrives, the earlier count is retracted and counted anew as a repeat.
   Texts share a state entry with a few others of the same hash bucket, since Spark
   spends far more on an entry than on a text.
3. The changes add up in a table of counters per part and set of failed filters, whose
   size depends on neither documents nor texts.  The table takes each micro-batch
   exactly once, also after a restart.

All orders follow from the counters, as a filter removes what fails it and no earlier one.

Defined results: NULL texts are empty ones, a NULL part is the part ``''``; rows that
repeat an id with its text are no repeats of each other; rows with a NULL id come after all others;
documents without a label count neither as good nor as toxic.
"""

from __future__ import annotations

import json
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from panelwise.sources.storage import new_location, subpath
from panelwise.streaming.upsert import UpsertTable

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
_SYMBOL = re.compile(r"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LAST = 2**63 - 1
TEXTS_PER_STATE = 100

_MEASURED = StructType([StructField("digest", BinaryType()), StructField("fails", IntegerType())])
COUNTERS = StructType([StructField("part", StringType()), StructField("fails", IntegerType()),
                       StructField("good", BooleanType()), StructField("toxic", BooleanType()),
                       StructField("n", LongType())])


def fails(text: str) -> int:
    """The filters A to D that ``text`` fails, as bits."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # at the six ASCII spaces
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2 | bool(_SYMBOL.search(text)) << 3)


@F.pandas_udf(_MEASURED)
def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")), fails(t)) for t in texts],
                        columns=_MEASURED.names)


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each text of a batch: its smallest id, the counts of that id and those of its repeats."""
    for batch in batches:
        texts: dict[bytes, tuple[int, Counter, Counter]] = {}
        for digest, doc, *row in batch.itertuples(index=False, name=None):
            least, first, later = texts.get(digest) or (doc, Counter(), Counter())
            if doc < least:
                later.update(first)
                least, first = doc, Counter()
            (first if doc == least else later)[tuple(row)] += 1
            texts[digest] = least, first, later
        yield pd.DataFrame(
            [(digest, least, json.dumps([[*k, n] for k, n in first.items()]),
              json.dumps([[*k, n] for k, n in later.items()]))
             for digest, (least, first, later) in texts.items()], columns=["digest", "least", "first", "later"])


def _corrected(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The changes of the counters that new rows of the texts of one bucket bring, retractions included."""
    texts: dict[bytes, tuple[int, str]] = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()

    def add(counts: str, repeated: bool = False, sign: int = 1) -> None:
        for part, failed, good, toxic, n in json.loads(counts):
            changes[part, failed | REPEATED * repeated, good, toxic] += sign * n

    for chunk in chunks:
        for digest, doc, counts, later in zip(*(chunk[c].tolist() for c in ("digest", "least", "first", "later"))):
            least, first = texts.get(digest, (doc, "[]"))
            add(counts, doc > least)
            add(later, True)
            if doc < least:
                add(first, False, -1)
                add(first, True)
                first = "[]"
            if doc <= least:
                texts[digest] = doc, counts if first == "[]" else json.dumps(json.loads(first) + json.loads(counts))
    state.update((pickle.dumps(texts),))
    yield pd.DataFrame({"changes": [json.dumps([[*k, n] for k, n in changes.items() if n])]})


def _added(rows: DataFrame) -> DataFrame:
    keys = [name for name in COUNTERS.names if name != "n"]
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def count_failures(docs: DataFrame, labels: DataFrame, location: str, expected: int, id_column: str = "doc_id",
                   text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """``(part, fails, good, toxic, n)``: documents of the stream ``docs`` by part, failed filters and labels.

    ``labels(id, quality, toxic)`` is a table, ``expected`` about the number of documents.  The stream takes all files there are and
    ends; it keeps its progress, its state and the counters under ``location``.
    """
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(part_column, F.lit("")).alias("part"),
                       _measured(F.coalesce(text_column, F.lit(""))).alias("m"))
    rows = rows.join(known, F.col("doc") == F.col("id"), "left").select(
        "m.digest", F.coalesce("doc", F.lit(_LAST)).alias("doc"), "part", "m.fails",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    bucket = F.pmod(F.xxhash64("digest"), F.lit(expected // TEXTS_PER_STATE + 1))
    changes = (rows.mapInPandas(_combined, "digest binary, least long, first string, later string")
               .withColumn("bucket", bucket).groupBy("bucket").applyInPandasWithState(
                   _corrected, "changes string", "texts binary", "append", GroupStateTimeout.NoTimeout))
    counters = UpsertTable(docs.sparkSession, subpath(location, "counters"), COUNTERS, COUNTERS.names[:-1], _added)
    as_lists = F.from_json("changes", "array<array<string>>")
    each = changes.select(F.explode(as_lists).alias("c")).select(
        *[F.col("c")[i].cast(field.dataType).alias(field.name) for i, field in enumerate(COUNTERS)])
    query = (each.writeStream.foreachBatch(counters.write_batch).outputMode("append")
             .option("checkpointLocation", subpath(location, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return counters.read().where("n <> 0")


def filter_orders(counters: DataFrame) -> DataFrame:
    """What every step of every order of the filters does in every part, from ``counters``."""
    def docs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    own = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    fresh = F.col("fails").bitwiseAND(F.col("earlier")) == 0
    failing = F.col("fails").bitwiseAND(own) != 0
    steps = (counters.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(FILTERS) - 1))))
             .withColumn("earlier", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1))))
             .where(F.col("earlier").bitwiseAND(own) == 0))
    orders = list(permutations(range(len(FILTERS))))
    # in one of k orders a filter comes before the k - 1 others that a document fails
    share = F.lit(len(orders)) / F.greatest(F.bit_count("fails"), F.lit(1))
    steps = steps.groupBy("part", "filter", "earlier").agg(
        docs(fresh & ~failing).alias("kept"), docs(fresh & failing).alias("removed"),
        docs(~fresh & failing).alias("redundant"), docs(F.col("fails") == own).alias("unique_fails"),
        docs(fresh & failing & F.col("good")).alias("good_lost"),
        docs(fresh & failing & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(failing, F.col("n") * share).otherwise(0)).cast("long").alias("shapley"))
    named = [("".join(FILTERS[f] for f in order), step + 1, f, sum(1 << g for g in order[:step]))
             for order in orders for step, f in enumerate(order)]
    plan = counters.sparkSession.createDataFrame(named, "filter_order string, step int, filter int, earlier int")
    return steps.join(plan, ["filter", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")

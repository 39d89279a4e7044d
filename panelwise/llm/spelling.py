"""Grouping of words with their spelling variants, by an index of variable-length grams.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  A word's form is its most frequent near word, if that is much more frequent.

1. A gram of two characters that many words hold tells little, so it is extended by the
   next character until it is rare or five long.  The frequent grams form the
   dictionary; its size is bounded by their share of all words.
2. Every word, with two marks at either end, is cut into such grams; those inside another
   one are left out.  One edit changes at most the grams that end within five places of
   each other, so near words share all but that many.  This bound is never below one gram.
3. So of a word that shares at least t grams with every near word, the t - 1 grams with
   the longest lists need not be looked up.  Words of one list and of fitting lengths are
   compared inside the join; long lists are split, so that no task compares a whole one.

Defined results: NULL words are left out; words without a near word have no form and are
their own root.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.sources.storage import pin

SHORTEST, LONGEST = 2, 5
_BEGIN, _END = "\x02\x02", "\x03\x03"
#: A gram that starts at more than one in so many words is extended.
RARE = 2000
#: Words of a list that one task compares with the others.
BLOCK = 2000
LETTERS = r"[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, word)`` for every run of Latin letters of every text, with A-Z in lower case."""
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    runs = F.regexp_extract_all(F.translate(text_column, upper, upper.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_column), F.explode(runs).alias("word"))


def grams(word: str, frequent: frozenset[str]) -> tuple[list[str], int]:
    """The grams of ``word``, repeated ones numbered, and how many of them near words share at least."""
    marked = _BEGIN + word + _END
    found, ends = [], []
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(marked) and end - start < LONGEST and marked[start:end] in frequent:
            end += 1
        if not ends or end > ends[-1]:
            found.append(marked[start:end])
            ends.append(end)
    affected = max(sum(end <= other < end + LONGEST for other in ends) for end in ends)
    seen: Counter = Counter()
    for i, gram in enumerate(found):
        seen[gram] += 1
        if seen[gram] > 1:
            found[i] = f"{gram}{seen[gram]}"
    return found, len(found) - affected


def near_words(words: DataFrame) -> DataFrame:
    """``(a, n_a, b, n_b)``: every pair of near words of ``words(word, n)`` of six characters or more, once."""
    marked = F.concat(F.lit(_BEGIN), "word", F.lit(_END))
    parts = words.select(marked.alias("m"), F.explode(F.sequence(F.lit(1), F.length(marked) - 1)).alias("at"))
    parts = parts.select(F.explode(F.array(*[F.substring("m", F.col("at"), F.lit(k)) for k in range(SHORTEST, LONGEST)]))
                         .alias("gram"))
    often = parts.groupBy("gram").count().where(F.col("count") > words.count() / RARE)
    frequent = frozenset(r["gram"] for r in often.select("gram").collect())  # at most RARE for each place in a word

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["grams"], batch["least"] = zip(*(grams(w, frequent) for w in batch["word"]))
            yield batch

    indexed = words.mapInPandas(cut, "word string, n long, grams array<string>, least int")
    listed = pin(indexed.select("word", "n", "least", F.explode("grams").alias("gram")))
    lists = listed.groupBy("gram").agg(F.count(F.lit(1)).alias("size"))
    rarest = F.sort_array(F.collect_list(F.struct("size", "gram")))
    looked_up = pin(listed.join(lists, "gram").groupBy("word", "n", "least").agg(rarest.alias("lists"))
                    .select("word", "n", F.explode(F.slice("lists", F.lit(1), F.size("lists") - F.col("least") + 1)).alias("l"))
                    .select("word", "n", F.length("word").alias("length"), "l.gram",
                            F.floor(F.col("l.size") / BLOCK).cast("int").alias("last_block")))
    one = looked_up.select(
        F.col("word").alias("a"), F.col("n").alias("n_a"), "gram",
        F.explode(F.sequence(F.lit(0), "last_block")).alias("block"),
        F.col("length").alias("length_a")).withColumn("length", F.explode(F.array("length_a", F.col("length_a") + 1)))
    other = looked_up.select(F.col("word").alias("b"), F.col("n").alias("n_b"), "gram", "length",
                             F.pmod(F.xxhash64("word"), F.col("last_block") + 1).cast("int").alias("block"))
    once = (F.col("length") > F.col("length_a")) | (F.col("a") < F.col("b"))
    return (one.join(other, ["gram", "length", "block"]).where(once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b").distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form that the forms of each word lead to."""
    found = pin(forms.select("word", F.col("form").alias("root")))
    while True:  # every round doubles the steps taken, and every step multiplies the count
        later = found.select(F.col("word").alias("root"), F.col("root").alias("later"))
        joined = pin(found.join(later, "root", "left"))
        if joined.where("later is not null").isEmpty():
            return found
        found = joined.select("word", F.coalesce("later", "root").alias("root"))


def spelling_groups(words: DataFrame, least_count: int = 5, least_length: int = 6, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word among the occurrences ``words(word)``.

    ``least_length`` has to be 6 or more.  A form occurs at least ``times`` as often as its word.
    """
    counted = pin(words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") >= least_count))
    pairs = pin(near_words(counted))
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a"))
    best = F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word")))
    near = both.groupBy(F.col("a").alias("word"), F.col("n_a").alias("n")).agg(
        F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= times * F.col("n")
    near = pin(near.select("word", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                           F.when(is_form, -F.col("best.n")).alias("form_n")))
    roots = _roots(near.where("form is not null"))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")

"""Line deduplication by an exact set-similarity join, in DataFrame operations only.

A line is the set of its five-word shingles (all its words, if fewer).  It goes
when an earlier line, by document id and place, has an equal or similar set.

1. One pass counts the shingles of all lines in a fixed number of hash buckets;
   the counts order the shingles of each line by rarity.
2. Lines of equal words become one entry, however many there are.  Two sets with
   Jaccard similarity t or more share a shingle among the rarest n - ceil(t n) + 1
   of each, so only this prefix is listed.  Shingles that only one entry has are
   dropped at once.
3. Entries of one list are joined if their sizes and what they share of their
   prefixes, kept as bitmaps, leave a match possible.  First each entry meets the
   earliest of its list, which settles most of a large family of variants with a
   linear number of pairs; only what is left meets the others.
4. Candidates are verified on their full sets, which are made anew from the texts.
   Most lines are candidates of nothing, and their texts are not shuffled.

Shingles are compared by 48 bits of their hash within one rarity rank.

Defined results: NULL texts and lines without words are never removed; rows that
repeat an id are read as copies of one document, whose lines keep their place.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.word_arrays import WIDTH, settled, words
from panelwise.sources.storage import pin

BUCKETS = 1 << 16
_HASH_BITS = 48
_BITMAPS = 2  # of 64 bits each
_SLOTS = 1 << 17  # of 64 bits each, in the filter of candidate lines


def _hashed(text: Column) -> Column:
    """The hashed words of ``text``, as a column to build shingles from."""
    # with one kind of space left, lines are split at a character, much faster than at a pattern
    spaced = F.regexp_replace(text, r"[\t-\r]", " ")
    return settled(F.transform(words(spaced, " "), lambda word: F.xxhash64(word))).alias("words")


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, line, words, entry)`` for every line with a word; lines count from 0."""
    split = docs.select(F.col(id_column).alias("id"),
                        F.posexplode(F.split(text_column, "\n")).alias("line", "body"))
    return (split.select("id", "line", _hashed(F.col("body"))).where("size(words) > 0")
            .select("id", "line", "words", F.xxhash64("words").alias("entry")))


def _starts() -> Column:
    """Where the shingles of the column ``words`` start; a line of fewer than five words has one."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - WIDTH, F.lit(0)))


def _shingle(start: Column) -> Column:
    """The hashed shingle of the column ``words`` from ``start``; words past the end count for nothing."""
    return F.xxhash64(*[F.get("words", start + i) for i in range(WIDTH)]).bitwiseAND((1 << _HASH_BITS) - 1)


def _ranks(lines: DataFrame) -> Column:
    """An array that gives each hash bucket its rarity, in the bits above a hash, from the counts of all lines."""
    # exploding first keeps the hashing of every shingle inside generated code
    bucket = _shingle(F.col("start")).bitwiseAND(BUCKETS - 1).cast("int")
    counts = lines.select("words", F.explode(_starts()).alias("start")).groupBy(bucket.alias("bucket")).count()
    ranks = [0] * BUCKETS
    for row in counts.collect():  # as many rows as there are buckets, whatever the corpus
        ranks[row["bucket"]] = int(500 * math.log2(1 + row["count"])) << _HASH_BITS
    return F.from_json(F.lit(json.dumps(ranks)), "array<bigint>")


def _could_match(a: str, b: str, percent: int) -> Column:
    """Whether sizes and prefixes of two entries allow the similarity.

    The prefix that ends first holds all items of its entry up to there, so what the other prefix lacks of it
    the other set lacks too.  Which one ends first is not stored, so either may pass.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")

    def enough(x: str, y: str) -> Column:
        missing = sum((F.bit_count(F.col(f"{x}.bits{i}").bitwiseAND(F.bitwise_not(F.col(f"{y}.bits{i}"))))
                       for i in range(_BITMAPS)), F.col(f"{x}.alone"))
        return (100 + percent) * (F.col(f"{x}.n") - missing) >= percent * (n + m)

    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (enough(a, b) | enough(b, a))


def _bitmap(i: int) -> Column:
    """Bitmap ``i`` of the column ``item`` over a group: each item sets one bit of one bitmap."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("item").bitwiseAND(63).cast("int"))
    mine = F.shiftright("item", 6).bitwiseAND(_BITMAPS - 1) == i
    return F.bit_or(F.when(mine, bit).otherwise(0)).alias(f"bits{i}")


def _slot(key: str) -> list[Column]:
    """Where the filter of wanted lines marks ``key``: a row and the bit in it."""
    hashed = F.xxhash64(key)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int"))
    return [hashed.bitwiseAND(_SLOTS - 1).alias("slot"), bit.alias("bit")]


def _wanted_lines(docs: DataFrame, wanted: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(key, body)`` of the lines that ``wanted`` has the ``key`` (id, line) of, and of few others.

    The filter has a fixed size; the more lines are wanted, the more others pass.
    """
    marks = wanted.select(*_slot("key")).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    lines = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("line", "body"))
    return (lines.select(F.struct("id", "line").alias("key"), "body").select("*", *_slot("key"))
            .join(F.broadcast(marks), "slot").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("key", "body"))


def _sets(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(entry, items)``: the full set of every line in ``wanted(key, entry)``, from ``lines(key, body)``."""
    return (lines.join(wanted, "key").select("key", "entry", _hashed(F.col("body")))
            .where(F.xxhash64("words") == F.col("entry")).dropDuplicates(["key", "entry"])
            .select("entry", F.array_distinct(F.transform(_starts(), _shingle)).alias("items")))


def repeated_lines(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(id, line, exact)`` of every line to remove; ``exact`` if an earlier line has the same words."""
    lines = _lines(docs, id_column, text_column)
    ranks = _ranks(lines)
    # without NULLs, arrays of numbers are sorted much faster
    ranked = F.transform(F.transform(_starts(), _shingle), lambda h: h + F.coalesce(
        F.get(ranks, h.bitwiseAND(BUCKETS - 1).cast("int")), F.lit(0)))
    ordered = lines.select("id", "line", "entry", settled(F.sort_array(F.array_distinct(ranked))).alias("items"))
    n = F.size("items")
    beyond = F.ceil(n * percent / 100).cast("int") - 1  # items after the prefix
    classes = pin(ordered.select("id", "line", "entry", n.alias("n"),
                                 F.slice("items", 1, n - beyond).alias("prefix"),
                                 F.monotonically_increasing_id().alias("number")))

    key = F.struct("id", "line").alias("key")

    # a line of many documents is listed once, by the number of its first copy
    postings = (classes.groupBy("entry").agg(F.min(F.struct("id", "line", "number")).alias("first"), F.any_value("prefix").alias("prefix"))
                .select("first.number", F.explode("prefix").alias("item")))
    # items that only one line has are dropped where they arrive, without a second shuffle of all items
    same_item = Window.partitionBy("item")
    places = pin(postings.repartition("item").withColumn("listed", F.count(F.lit(1)).over(same_item)).where("listed > 1")
                 .select("item", "number"))

    shared = places.groupBy("number").agg(F.count(F.lit(1)).alias("shared"), *map(_bitmap, range(_BITMAPS)))
    maps = [f"bits{i}" for i in range(_BITMAPS)]
    sketches = (classes.select("number", key, "entry", "n", F.size("prefix").alias("size")).join(shared, "number")
                .select("number", F.struct("key", "entry", "n", (F.col("size") - F.col("shared")).alias("alone"), *maps)
                        .alias("e")))
    listed = pin(places.join(sketches, "number").select("item", "e"))

    def candidates(one: str, two: str) -> list[Column]:
        return [F.struct(f"{x}.key", f"{x}.entry").alias(name) for x, name in ((one, "a"), (two, "b"))]

    def verified(found: DataFrame) -> DataFrame:
        found = pin(found.distinct())
        wanted = found.select(F.explode(F.array("a", "b")).alias("w")).select("w.*").distinct()
        sets = pin(_sets(_wanted_lines(docs, wanted, id_column, text_column), wanted))
        common = F.size(F.array_intersect("one", "two"))
        return (found.select(F.col("a.entry").alias("a"), F.col("b.entry").alias("b"))
                .join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
                .where(100 * common >= percent * (F.size("one") + F.size("two") - common))
                .select(F.col("b").alias("entry")).distinct())

    earliest = listed.groupBy("item").agg(F.min("e").alias("lead"))
    matched = pin(verified(listed.join(earliest, "item")
                           .where((F.col("lead.entry") != F.col("e.entry")) & _could_match("lead", "e", percent))
                           .select(*candidates("lead", "e"))))
    left = listed.join(matched, F.col("e.entry") == matched["entry"], "left_anti")
    others = listed.select("item", F.col("e").alias("o"))
    more = (left.join(others, "item")
            .where((F.col("o.key") < F.col("e.key")) & _could_match("o", "e", percent))
            .select(*candidates("o", "e")))
    similar = matched.union(verified(more)).withColumn("similar", F.lit(True))

    first = classes.groupBy("entry").agg(F.min(key).alias("first"))
    found = classes.select(key, "entry").join(first, "entry").join(similar, "entry", "left")
    exact = F.col("key") != F.col("first")
    return (found.where(exact | F.col("similar"))
            .select(F.col("key.id").alias(id_column), "key.line", exact.alias("exact")))


def drop_repeated_lines(docs: DataFrame, percent: int = 80, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``docs`` without their repeated lines; a document that loses every line keeps an empty text."""
    gone = (repeated_lines(docs, percent, id_column, text_column)
            .groupBy(F.col(id_column).alias("id")).agg(F.collect_set("line").alias("lines")))
    kept = F.array_join(F.filter(F.split(docs[text_column], "\n"),
                                 lambda x, i: ~F.array_contains(gone["lines"], i)), "\n")
    text = F.when(gone["lines"].isNull(), docs[text_column]).otherwise(kept)
    return (docs.join(gone, docs[id_column].eqNullSafe(gone["id"]), "left")
            .select(*[text.alias(c) if c == text_column else docs[c] for c in docs.columns]))

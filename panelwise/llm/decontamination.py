"""Benchmark decontamination: passages of benchmark items inside documents, in DataFrame operations only.

1. Shingles of five words that a document shares with an item tell where a
   window as long as the item may hold it: the window starts as far before the
   shingle as the item does.
2. Every such window gets a 64-bit SimHash, in which each shingle votes with the
   number of its characters.  Item fingerprints are indexed in four blocks of
   sixteen bits, each with all values up to three flipped bits.  Fingerprints that
   differ in at most 15 bits agree to three bits in at least one block, so the
   index finds all of them, and about one in 25 unrelated pairs.  Of the windows
   at 80 % similarity about one in 50 lies outside the radius, above 85 % hardly any.
3. Candidates are verified by the exact similarity of the weighted shingle sets:
   characters in shared shingles over characters in all of them.

Words are runs of letters, marks and digits in lower case; in scripts without spaces,
every character is a word.  Items of fewer than five words are one shingle of all their
words, which a document holds as it is or not at all; those of one word or fewer than
eight characters are not looked for.  Only the distinct
shingles of the items are broadcast, and only while their counted number is small.

Defined results: NULL and empty texts hold nothing; items without a word match
nothing; rows that repeat an id are reported once.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.word_arrays import WIDTH, settled, windows
from panelwise.llm.word_arrays import words as split_words
from panelwise.sources.storage import pin

SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
_BLOCKS, _BLOCK_BITS, _FLIPS = 4, 16, 3
RADIUS = _BLOCKS * (_FLIPS + 1) - 1
_NEAR = [sum(1 << b for b in flipped) for k in range(_FLIPS + 1) for flipped in combinations(range(_BLOCK_BITS), k)]
#: Up to so many distinct item shingles, of 8 bytes each, are sent to every executor.
MOST_BROADCAST = 1_000_000
_WEIGHT_BITS = 24  # a shingle of more characters than fit, 16 million, counts as so many
#: Words and characters that an item needs to be looked for; shorter ones stand in texts by chance.
LEAST_WORDS, LEAST_CHARS = 2, 8


def words(text: Column) -> Column:
    return split_words(F.regexp_replace(text, _UNSPACED, " $1 "), SEPARATORS)


def _short_passages(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """``(id, item, start, similarity)`` of ``items(item, w)`` of fewer than five words in ``docs(id, w)``."""
    lengths = [n for n, in items.select(F.size("w")).distinct().collect()]
    if not lengths:
        return None
    parts = F.flatten(F.array(*[F.transform("w", lambda _, i: F.struct(i.alias("start"), F.slice("w", i + 1, n).alias("w")))
                                for n in lengths]))
    return (docs.select("id", F.explode(parts).alias("p")).select("id", "p.*").join(items, "w")
            .groupBy("id", "item").agg(F.min("start").alias("start")).withColumn("similarity", F.lit(1.0)))


def _shingles(tokens: Column) -> Column:
    """Distinct shingles of a word array: hashes whose low bits are the weight."""
    def one(i: Column) -> Column:
        part = F.slice(tokens, i, WIDTH)
        weight = F.least(F.length(F.array_join(part, "")), F.lit((1 << _WEIGHT_BITS) - 1))
        return F.shiftleft(F.xxhash64(part), _WEIGHT_BITS).bitwiseOR(weight.cast("long"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(tokens) - (WIDTH - 1)), one))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"),
                       lambda total, h: total + h.bitwiseAND((1 << _WEIGHT_BITS) - 1))


def simhash(shingles: Column) -> Column:
    """The 64-bit fingerprint of weighted ``shingles``."""
    zero = F.lit(0).cast("long")

    def voted(bit: Column) -> Column:
        def vote(total: Column, h: Column) -> Column:
            weight = h.bitwiseAND((1 << _WEIGHT_BITS) - 1)
            # the weight fills the low bits, so bits are drawn from a new hash
            on = F.call_function("shiftright", F.xxhash64(h), bit).bitwiseAND(1) == 1
            return total + F.when(on, weight).otherwise(-weight)
        return F.aggregate(shingles, zero, vote) > 0

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), zero, lambda out, bit: out.bitwiseOR(
        F.when(voted(bit), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(zero)))


def _blocks(fingerprint: str, near: list[int]) -> Column:
    """``(block, value)`` for every block of a fingerprint, with the bits of ``near`` flipped."""
    flips = F.from_json(F.lit(json.dumps(near)), "array<bigint>")

    def block(b: int) -> Column:
        value = F.shiftright(fingerprint, b * _BLOCK_BITS).bitwiseAND((1 << _BLOCK_BITS) - 1)
        return F.transform(flips, lambda x: F.struct(F.lit(b).alias("block"), value.bitwiseXOR(x).alias("value")))

    return F.explode(F.flatten(F.array(*map(block, range(_BLOCKS))))).alias("key")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text") -> DataFrame:
    """``(id, item, start_word, similarity)``: the best window of each document for each item it holds."""
    items = (benchmark.select(F.col(item_column).alias("item"), words(F.col(item_text_column)).alias("w")))
    short = items.where(F.size("w").between(LEAST_WORDS, WIDTH - 1)
                        & (F.length(F.array_join("w", "")) >= LEAST_CHARS))
    items = items.where(F.size("w") >= WIDTH)
    items = pin(items.select("item", "w", F.size("w").alias("length"), _shingles(F.col("w")).alias("shingles"))
                .withColumn("print", simhash(F.col("shingles"))))
    places = items.select("length", F.posexplode(windows(F.col("w"))).alias("offset", "part"))
    places = pin(places.select("length", "offset", F.xxhash64("part").alias("shingle"))
                 .where(F.col("offset") <= F.col("length") - WIDTH).distinct())
    known = pin(places.select("shingle").distinct())
    if known.count() <= MOST_BROADCAST:
        known = F.broadcast(known)

    read = docs.select(F.col(id_column).alias("id"), settled(words(F.col(text_column))).alias("w"))
    parts = read.select("id", F.posexplode(windows(F.col("w"))).alias("at", "part"))
    hits = pin(parts.select("id", "at", F.xxhash64("part").alias("shingle")).join(known, "shingle", "left_semi"))
    starts = (hits.join(places, "shingle")
              .select("id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length")
              .distinct())
    spots = starts.groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("spots"))
    holding = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    holding = holding.join(spots, holding["id"].eqNullSafe(spots["id"])).select(
        holding["id"], words(F.col("text")).alias("w"), "spots")
    windowed = (holding.select("id", "w", F.explode("spots").alias("spot"))
                .select("id", "spot.start",
                        settled(F.slice("w", F.col("spot.start") + 1, F.col("spot.length"))).alias("w"))
                .where(F.size("w") >= WIDTH))
    windowed = pin(windowed.select("id", "start", settled(_shingles(F.col("w"))).alias("found"))
                   .withColumn("mark", simhash(F.col("found"))))

    index = items.select("item", "print", _blocks("print", _NEAR)).select("item", "print", "key.*")
    probes = windowed.select("id", "start", "mark", _blocks("mark", [0])).select("id", "start", "mark", "key.*")
    near = F.bit_count(F.col("mark").bitwiseXOR(F.col("print"))) <= RADIUS
    pairs = (probes.join(index, (probes["block"] == index["block"]) & (probes["value"] == index["value"]) & near)
             .select("mark", "item").distinct())
    common = _weight(F.array_intersect("found", "shingles"))
    union = _weight(F.array_union("found", "shingles"))
    best = (windowed.join(pairs, "mark").join(items.select("item", "shingles"), "item")
            .select("id", "item", "start", (common / union).alias("similarity"))
            .where(F.col("similarity") * 100 >= percent)
            .groupBy("id", "item").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
            .select("id", "item", (-F.col("best.col2")).alias("start"), "best.similarity"))
    whole = _short_passages(read, short)
    return (best if whole is None else best.union(whole)).select(
        F.col("id").alias(id_column), F.col("item").alias(item_column), F.col("start").alias("start_word"), "similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The ``docs`` that hold no benchmark item."""
    found = benchmark_passages(docs, benchmark, percent, id_column, text_column)
    found = found.select(F.col(id_column).alias("_found")).distinct()
    return docs.join(found, docs[id_column].eqNullSafe(found["_found"]), "left_anti")

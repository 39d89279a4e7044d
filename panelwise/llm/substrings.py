"""Exact substring deduplication: remove every byte inside a long string that occurs elsewhere.

1. A window of ``least`` bytes is represented by the smallest hash among its
   32-byte grams.  Equal windows have the same smallest gram at the same place, so
   runs of windows around one gram form segments, and a repeated string can only be
   found between segments of one gram.  Grams that occur once drop out at once.
2. Equal segments become one entry, repeated as a whole, however many copies there
   are.  Different segments of one gram go on if half a window beside the gram is
   the same in both, with the bytes of one copy each.
3. Their segments are joined into texts of bounded size, each with a suffix array
   and its Burrows-Wheeler transform.  Intervals of equal prefixes are extended
   backwards breadth first: level l fixes all common prefixes of l - 1 bytes, so
   after ``least`` levels the neighbours without a value share at least that much.
   A gram with more segments than one such text holds, as beside a passage that many
   texts share, is not indexed: the hashes of its windows are counted instead.
4. The repeated windows of every segment go back to the texts that hold it.

Everything about a text follows from its content, so rows with equal texts get equal
results.  Matches never cross texts.  Defined results: NULL and empty texts count as
empty and lose nothing; so do texts shorter than ``least`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType)

from panelwise.sources.storage import new_location

LEAST = 400
GRAM = 32
#: Bytes of different segments that are indexed together; grams with more have their windows counted.
INDEX_BYTES = 500_000
_PLACE_BITS = 24
_STRETCH = 1 << 22  # long texts are cut into overlapping stretches of so many windows
_UNSET = -1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_SEGMENT = StructType([StructField("gram", LongType()), StructField("content", LongType()),
                       StructField("start", LongType()), StructField("size", IntegerType()),
                       StructField("contexts", ArrayType(LongType(), False))])
_RUN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def segments(data: bytes, least: int = LEAST) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """``(gram, content, start, size, contexts)`` of ``data``; each window start is in one segment.

    A window reaches at least half of its other bytes to the left or to the right of
    its gram.  ``contexts`` hashes the two halves, as far as the segment holds them:
    segments that share neither have no window in common.
    """
    half = (least - GRAM) // 2
    for begin in range(0, len(data) - least + 1, _STRETCH):
        part = np.frombuffer(data[begin:begin + _STRETCH + least - 1], np.uint8)
        grams = part.astype(np.uint64) + np.uint64(1)
        width, factor = 1, _FACTOR
        while width < GRAM:
            grams = grams[:-width] * factor + grams[width:]
            factor = np.uint64(int(factor) ** 2 % 2**64)
            width *= 2
        grams = (grams ^ (grams >> np.uint64(31))) * _FACTOR
        places = np.arange(len(grams), dtype=np.uint64)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        best = (grams & ~low) | places
        span, width = least - GRAM + 1, 1  # grams in a window
        while 2 * width <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < span:
            best = np.minimum(best[:len(best) - (span - width)], best[span - width:])
        anchor = (best & low).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        ends = np.r_[starts[1:], len(anchor)] + least - 1
        keys = grams[anchor[starts]].view(np.int64)
        for gram, at, start, end in zip(keys.tolist(), anchor[starts].tolist(), starts.tolist(), ends.tolist()):
            at, start, end = begin + at, begin + start, begin + end
            sides = ((at - half, at), (at + GRAM, at + GRAM + half))
            yield (gram, xxhash.xxh3_64_intdigest(data[start:end]) - 2**63, start, end - start,
                   [xxhash.xxh3_64_intdigest(data[a:b], seed=side) - 2**63
                    for side, (a, b) in enumerate(sides) if a >= start and b <= end])


def _sorted_by(key: np.ndarray, largest: int) -> np.ndarray:
    """The order that sorts ``key``, whose values are at most ``largest``; equal keys in any order."""
    bits = len(key).bit_length()
    if largest.bit_length() + bits > 63:
        return np.argsort(key)
    return np.sort(key << bits | np.arange(len(key))) & ((1 << bits) - 1)  # faster than argsort


def _suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``symbols``, whose last one is unique, and its inverse."""
    n, base = len(symbols), int(symbols.max()) + 1
    padded = np.r_[symbols, np.zeros(2, np.int64)]
    key = (padded[:n] * base + padded[1:n + 1]) * base + padded[2:]
    order = _sorted_by(key, base**3)
    ordered = key[order]
    at, span = np.arange(n), 3
    while True:
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        if span == 3:
            heads = np.maximum.accumulate(np.where(new, at, 0))
            rank = np.empty(n, np.int64)
            rank[order] = heads
            open_at = np.flatnonzero(~(new & np.r_[new[1:], True]))
        else:
            heads = np.maximum.accumulate(np.where(new, open_at, 0))
            rank[order[open_at]] = heads
            open_at = open_at[~(new & np.r_[new[1:], True])]
        if not len(open_at):
            return order, rank
        group = order[open_at]
        key = rank[group] * (n + 1) + np.where(group + span < n, rank[np.minimum(group + span, n - 1)] + 1, 0)
        inner = _sorted_by(key, (n + 1) ** 2)
        order[open_at], ordered = group[inner], key[inner]
        span *= 2


def repeated(texts: list[bytes], least: int = LEAST) -> list[np.ndarray]:
    """For each of ``texts``: the starts of strings of ``least`` bytes that also start elsewhere."""
    sizes = np.array([len(x) + 1 for x in texts])
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + len(texts)
    symbols[ends - 1] = np.arange(len(texts))  # every text ends in a symbol of its own
    order, rank = _suffix_order(symbols)
    n = len(symbols)
    before = (order - 1) % n
    last_first, transform = rank[before], symbols[before]

    common = np.full(n + 1, _UNSET, np.int32)  # common prefix of suffixes i - 1 and i, once known
    common[0] = common[n] = 0
    low, high = np.array([0]), np.array([n])
    for level in range(1, least + 1):
        width = high - low
        total = np.cumsum(width)
        if not len(width):
            break
        at = np.arange(total[-1]) + np.repeat(low - total + width, width)
        to = last_first[at]
        seq = _sorted_by(to, n)
        to, symbol, source = to[seq], transform[at[seq]], np.repeat(np.arange(len(width)), width)[seq]
        new = np.r_[True, (symbol[1:] != symbol[:-1]) | (source[1:] != source[:-1])]
        low, high = to[new], to[np.r_[new[1:], True]] + 1
        fresh = common[high] == _UNSET
        if level == 1:
            fresh |= high == n
        common[high[common[high] == _UNSET]] = level - 1
        low, high = low[fresh], high[fresh]
    same = common == _UNSET
    found = np.sort(order[same[:-1] | same[1:]])
    cuts = np.searchsorted(found, ends)
    return [part - (end - size) for part, end, size in
            zip(np.split(found, cuts[:-1]), ends, sizes)]


def _written(table: DataFrame) -> DataFrame:
    """``table`` as read back from a fresh folder that all executors share."""
    folder = new_location(table.sparkSession, "duplicated_substrings")
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _runs(starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the byte runs covered by windows at the ascending ``starts``."""
    cut = np.flatnonzero(np.diff(starts) > least)
    return starts[np.r_[0, cut + 1]], starts[np.r_[cut, len(starts) - 1]] + least


def _counted(held: DataFrame, least: int) -> DataFrame:
    """``(gram, content, low, high)``: runs of windows of ``held(gram, content, bytes)`` that occur twice or more."""

    @F.pandas_udf(ArrayType(LongType()))
    def hashes(parts: pd.Series) -> pd.Series:
        return pd.Series([[xxhash.xxh3_64_intdigest(x[i:i + least]) - 2**63 for i in range(len(x) - least + 1)]
                          for x in parts])

    @F.pandas_udf(ArrayType(_RUN))
    def runs(starts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in zip(*_runs(np.sort(x), least))] for x in starts])

    windows = held.select("gram", "content", F.posexplode(hashes("bytes")).alias("at", "window"))
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return (windows.join(again, "window").groupBy("gram", "content")
            .agg(F.collect_list(F.col("at").cast("long")).alias("starts"))
            .select("gram", "content", F.explode(runs("starts")).alias("r"))
            .select("gram", "content", F.col("r.start").alias("low"), F.col("r.end").alias("high")))


def duplicated_substrings(docs: DataFrame, least: int = LEAST, id_column: str = "doc_id",
                          text_column: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept_sha256, spans)`` per row; ``spans`` are byte ranges to remove."""

    @F.pandas_udf(ArrayType(_SEGMENT))
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(_SEGMENT.names, x)) for x in segments(t.encode(), least)] for t in texts])

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, int, bytes]] = []

        def flush() -> pd.DataFrame:
            rows = []
            for (gram, content, _), starts in zip(held, repeated([x[2] for x in held], least)):
                if len(starts):
                    rows += [(gram, content, int(a), int(b)) for a, b in zip(*_runs(starts, least))]
            return pd.DataFrame(rows, columns=["gram", "content", "low", "high"])

        size = 0
        for batch in batches:
            for row in zip(batch["gram"], batch["content"], batch["bytes"]):
                if held and row[:2] == held[-1][:2]:
                    continue
                if size >= index_bytes and row[0] != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield flush()

    @F.pandas_udf(StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                              StructField("n_spans", LongType()), StructField("kept_sha256", StringType()),
                              StructField("spans", ArrayType(_RUN))]))
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, found):
            data, spans = text.encode(), []
            for run in sorted((r["start"], r["end"]) for r in (runs if runs is not None else ())):
                if spans and run[0] <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(run[1], spans[-1][1]))
                else:
                    spans.append(run)
            kept, at = hashlib.sha256(), 0
            for start, end in spans:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest(),
                         [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("text_id"))
    parts = (rows.where(F.octet_length("text") >= least)
             .select("text_id", F.explode(cut("text")).alias("s")).select("text_id", "s.*"))
    parts = _written(parts)
    entries = parts.groupBy("gram", "content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("text_id", "start", "size", "contexts")).alias("holder"))
    entries = _written(entries.select("gram", "content", "holder", (F.col("copies") > 1).alias("copied")))
    sides = entries.select("gram", "content", F.explode("holder.contexts").alias("context"))
    shared = sides.groupBy("gram", "context").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    contested = sides.join(shared, ["gram", "context"]).select("gram", "content").distinct()
    contested = _written(entries.join(contested, ["gram", "content"]).select("gram", "content", "holder"))
    large = (contested.groupBy("gram").agg(F.sum("holder.size").alias("bytes"))
             .where(F.col("bytes") > index_bytes).select("gram"))
    large = _written(large)
    wanted = (contested
              .groupBy("holder.text_id")
              .agg(F.collect_list(F.struct("gram", "content", "holder.start", "holder.size")).alias("parts")))
    wanted = wanted.join(rows.groupBy("text_id").agg(F.min("id").alias("holder_id")), "text_id")
    # whole rows are dealt out just as for the last join, so Spark shuffles the texts once;
    # of the copies of a text, only the row with the smallest id sends its segments on
    held = (rows.join(wanted, "text_id").where(F.col("id").eqNullSafe(F.col("holder_id")))
            .select(F.encode("text", "utf-8").alias("data"), F.explode("parts").alias("p"))
            .select("p.gram", "p.content",
                    F.substring("data", (F.col("p.start") + 1).cast("int"), F.col("p.size")).alias("bytes")))
    counted = _counted(held.join(large, "gram", "left_semi"), least)
    found = (held.join(large, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram", "content")
             .mapInPandas(index, "gram long, content long, low long, high long"))

    whole = entries.where("copied").select("gram", "content", F.lit(0).cast("long").alias("low"),
                                           F.col("holder.size").cast("long").alias("high"))
    runs = (parts.join(whole.union(found).union(counted), ["gram", "content"])
            .select("text_id", (F.col("start") + F.col("low")).alias("start"),
                    (F.col("start") + F.col("high")).alias("end"))
            .distinct().groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("runs")))
    return (rows.join(runs, "text_id", "left").select("id", remove("text", "runs").alias("r"))
            .select(F.col("id").alias(id_column), "r.*"))

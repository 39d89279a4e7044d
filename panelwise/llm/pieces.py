"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A text becomes the pieces of a trained merge-type model.  Starting from single
characters, the agenda holds every adjacent pair that forms a known piece and
the best-scored one is merged first.  A candidate merge is left out of the
agenda when a hash of the seed, the document's id, the word's position, the place
and the piece falls below the dropout rate.  So one seed always gives the same
segmentation, on any executor and after any retry, while every occurrence of a
word, and every other seed, draws anew.
Characters that no piece covers become byte pieces.  Whatever was merged, the
pieces of a text join to exactly that text.

Pieces never join two words, and which of its possible merges are left out settles
how a word is segmented.  So occurrences of a word in a batch that leave out the same
ones are segmented once, all words together in numpy.  Words of many characters go
through a heap.

Defined results: a NULL text has NULL pieces, an empty one has none; repeated
rows are encoded alike; columns other than id and text are not read.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType)

SPACE = "▁"  # how a model writes a space
CHUNK_BYTES = 1_500_000
LONG_WORD = 48
MASK_BITS = 40  # words with more possible merges are segmented at every occurrence
_NEVER = np.iinfo(np.int64).max
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_RUN = re.compile(r" *[^ ]+| +")


@dataclass(frozen=True)
class PieceModel:
    """The pieces that merges can form (by id, spaces written as such), their order, and byte ids."""

    pieces: tuple[bytes | None, ...]
    order: tuple[int, ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        by_byte = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        pieces = [None if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in by_byte.items():
            pieces[i] = bytes([value])
        ranked = sorted(ids, key=lambda i: (-model.get_score(i), i))
        order = [0] * len(pieces)
        for place, i in enumerate(ranked):
            order[i] = place
        return cls(tuple(pieces), tuple(order), tuple(by_byte[b] for b in range(256)))


class _Index:
    """Places of values among sorted keys; a table by hash spares all searches but those of clashing keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.table = np.full(1 << 22, -1, np.int32)
        self.table[self._slots(keys)] = np.arange(len(keys))

    @staticmethod
    def _slots(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * _A >> np.uint64(42)).view(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``values`` are keys, and their places among the keys."""
        place = self.table[self._slots(values)]
        hit = np.flatnonzero(place >= 0)
        wanted, place = values[hit], place[hit]
        same = self.keys[place] == wanted
        other = np.flatnonzero(~same)
        place[other] = np.minimum(np.searchsorted(self.keys, wanted[other]), len(self.keys) - 1)
        same[other] = self.keys[place[other]] == wanted[other]
        return hit[same], place[same]


class _Tables:
    """Numpy look-ups of a model, made once in each Python worker."""

    def __init__(self, model: PieceModel):
        merged = {p.decode(): i for i, p in enumerate(model.pieces)
                  if p is not None and i not in set(model.byte_ids)}
        self.size = len(model.pieces)
        self.byte_ids = np.array(model.byte_ids, np.int32)
        self.symbol = np.full(0x110000, -1, np.int32)
        for text, i in merged.items():
            if len(text) == 1:
                self.symbol[ord(text)] = i
        pairs = {merged[t[:k]] * self.size + merged[t[k:]]: i for t, i in merged.items()
                 for k in range(1, len(t)) if t[:k] in merged and t[k:] in merged}
        self.keys = _Index(np.array(sorted(pairs), np.int64))
        self.made = np.array([pairs[k] for k in self.keys.keys.tolist()], np.int32)
        self.pairs = pairs
        made = sorted(set(pairs.values()))
        spelt = sorted((_spelling([ord(c) for c in model.pieces[i].decode()]), i) for i in made)
        self.spellings = _Index(np.array([x for x, _ in spelt], np.uint64))
        self.spelt = np.array([i for _, i in spelt], np.int64)
        self.widths = sorted({len(model.pieces[i].decode()) for i in made})
        self.order = np.array(model.order, np.int64)
        written = [p or b"" for p in model.pieces]
        self.bytes = np.frombuffer(b"".join(written), np.uint8)
        self.ends = np.cumsum([len(p) for p in written])
        self.lengths = np.array([len(p) for p in written])


def _spelling(points: list[int]) -> int:
    value = 0
    for point in points:
        value = (value * int(_A) + point + 1) % 2**64
    return value


@lru_cache(maxsize=2)
def _tables(model: PieceModel) -> _Tables:
    return _Tables(model)


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of all runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _skipped(word: np.ndarray, at: np.ndarray, piece: np.ndarray, rate: float) -> np.ndarray:
    """Whether the hash of an occurrence leaves out the merge that makes ``piece`` at character ``at``."""
    h = word + at.astype(np.uint64) * _A + piece.astype(np.uint64) * _C
    h = (h ^ (h >> np.uint64(30))) * _B
    h = (h ^ (h >> np.uint64(27))) * _C
    return (h >> np.uint64(11)) < np.uint64(int(rate * 2.0**53))


def _merge_long(symbols: np.ndarray, word: np.uint64, rate: float, t: _Tables) -> list[int]:
    """The same merges for one word of any length, with a heap as agenda."""
    s = symbols.tolist()
    after, before = list(range(1, len(s) + 1)), list(range(-1, len(s) - 1))
    agenda: list[tuple[int, int, int, int, int]] = []

    def propose(*lefts: int) -> None:
        found = [(i, made) for i in lefts if i >= 0 and after[i] < len(s) and s[i] >= 0 and s[after[i]] >= 0
                 and (made := t.pairs.get(s[i] * t.size + s[after[i]])) is not None]
        if found:
            at, made = (np.array(x) for x in zip(*found))
            for (i, piece), out in zip(found, _skipped(word, at, made, rate) if rate else [False] * len(found)):
                if not out:
                    heapq.heappush(agenda, (int(t.order[piece]), i, s[i], s[after[i]], piece))

    propose(*range(len(s)))
    while agenda:
        _, i, left, right, piece = heapq.heappop(agenda)
        j = after[i]
        if s[i] != left or j >= len(s) or s[j] != right:
            continue
        s[i], s[j] = piece, None
        after[i] = after[j]
        if after[j] < len(s):
            before[after[j]] = i
        propose(before[i], i)
    return [x for x in s if x is not None]


def _points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all words, each with a space in front, and their number in each word."""
    points = np.frombuffer((" " + " ".join(words)).encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.fromiter(map(len, words), np.int64, len(words)) + 1


def _possible(points: np.ndarray, lengths: np.ndarray, t: _Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, at, piece)`` of every merge that any segmentation of the words can propose, by word."""
    unit = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(points)) - (np.cumsum(lengths) - lengths)[unit]
    left = lengths[unit] - at  # characters up to the end of the word
    begin, value, width = np.arange(len(points)), points.astype(np.uint64) + np.uint64(1), 1
    found = []
    for wanted in t.widths:
        while width < wanted:
            stay = left[begin] > width
            begin, value = begin[stay], value[stay]
            value = value * _A + points[begin + width] + np.uint64(1)
            width += 1
        hit, place = t.spellings.find(value)
        found.append((begin[hit], t.spelt[place]))
    begin, piece = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(begin, kind="stable")
    begin = begin[order]
    return unit[begin], at[begin], piece[order]


def _alike(index: np.ndarray, draws: np.ndarray, words: list[str], rate: float,
           t: _Tables) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence for each word and set of left out merges, and for every occurrence its number among them.

    ``index`` has the word of each occurrence and ``draws`` its hash.
    """
    word, at, piece = _possible(*_points(words), t)
    number = np.bincount(word, minlength=len(words))
    first = np.cumsum(number) - number
    key = index << MASK_BITS
    many = np.flatnonzero(number[index] > MASK_BITS)
    for bit in range(min(MASK_BITS, number.max(initial=0))):
        open_at = np.flatnonzero(number[index] > bit) if not bit else open_at[number[index[open_at]] > bit]
        merge = first[index[open_at]] + bit
        key[open_at] |= _skipped(draws[open_at], at[merge], piece[merge], rate).astype(np.int64) << bit
    key[many] = -1 - many
    _, chosen, same = np.unique(key, return_index=True, return_inverse=True)
    return chosen, same


def segment(words: list[str], hashes: np.ndarray, rate: float, t: _Tables) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of every word, each with a space in front, one after the other; pieces per word.

    ``hashes`` has a hash for each word, from which its left out merges are drawn.
    """
    points, lengths = _points(words)
    starts = np.cumsum(lengths) - lengths
    unit = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(points)) - starts[unit]
    symbols = t.symbol[points]
    symbols = np.where(symbols < 0, -1 - points.astype(np.int64), symbols)  # left for the byte pieces

    done: list[tuple[np.ndarray, np.ndarray]] = []
    long = np.flatnonzero(lengths > LONG_WORD)
    for w in long.tolist():
        ids = _merge_long(symbols[starts[w]:starts[w] + lengths[w]], hashes[w], rate, t)
        done.append((np.full(len(ids), w), np.array(ids, np.int64)))
    if len(long):
        rest = lengths[unit] <= LONG_WORD
        unit, at, symbols = unit[rest], at[rest], symbols[rest]
    while len(unit):
        keys = symbols[:-1] * t.size + symbols[1:]
        keys[(unit[:-1] != unit[1:]) | (symbols[:-1] < 0) | (symbols[1:] < 0)] = -1
        hit, place = t.keys.find(keys)
        piece = t.made[place]
        if rate:
            stay = ~_skipped(hashes[unit[hit]], at[hit], piece, rate)
            hit, piece = hit[stay], piece[stay]
        rank = np.full(len(unit), _NEVER)
        rank[hit] = t.order[piece] << 32 | hit
        first = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
        best = np.minimum.reduceat(rank, first)
        more = best < _NEVER
        live = np.repeat(more, np.diff(np.r_[first, len(unit)]))
        done.append((unit[~live], symbols[~live]))
        left = best[more] & 0xFFFFFFFF
        made = np.empty(len(unit), np.int64)
        made[hit] = piece
        symbols[left] = made[left]
        live[left + 1] = False
        unit, at, symbols = unit[live], at[live], symbols[live]

    units, ids = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(units, kind="stable")
    units, ids = units[order], ids[order]
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        chars = "".join(map(chr, (-1 - ids[unknown]).tolist()))
        raw = np.frombuffer(chars.encode("utf-8", "surrogatepass"), np.uint8)
        width = np.ones(len(ids), np.int64)
        value = -1 - ids[unknown]
        width[unknown] += (value > 0x7F).astype(int) + (value > 0x7FF) + (value > 0xFFFF)
        units, ids = np.repeat(units, width), np.repeat(ids, width)
        ids[ids < 0] = t.byte_ids[raw]
    return ids.astype(np.int32), np.bincount(units, minlength=len(words))


def _words(text: str) -> list[str]:
    """Words without the one space in front of each; further spaces stay with the word after them."""
    if "  " not in text and text[:1] != " ":
        return text.split(" ")
    return [x[1:] for x in _RUN.findall(" " + text)]


def encode(texts: list[str], keys: np.ndarray, rate: float, t: _Tables) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all ``texts``, one after the other, and the number of each text's pieces.

    ``keys`` has a hash for each text, from which the merges that it leaves out are drawn.
    """
    split = [_words(x) if x else [] for x in texts]
    n_words = np.fromiter(map(len, split), np.int64, len(split))
    if not n_words.sum():
        return np.empty(0, np.int32), n_words
    every = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
    index, words = every.indices.to_numpy().astype(np.int64), every.dictionary.to_pylist()
    if rate:
        position = _gather(np.zeros(len(split), np.int64), n_words).astype(np.uint64)
        draws = (np.repeat(keys, n_words) ^ (position + _B)) * _A
        draws = (draws ^ (draws >> np.uint64(32))) * _B
        chosen, same = _alike(index, draws, words, rate, t)
        words, draws, index = [words[i] for i in index[chosen].tolist()], draws[chosen], same
    else:
        draws = np.zeros(len(words), np.uint64)
    ids, sizes = segment(words, draws, rate, t)
    lengths = sizes[index]
    out = ids[_gather((np.cumsum(sizes) - sizes)[index], lengths)]
    ends = np.r_[0, np.cumsum(lengths)][np.cumsum(n_words)]
    return out, np.diff(np.r_[0, ends])


def decode(ids: np.ndarray, t: _Tables) -> bytes:
    """The bytes that ``ids`` stand for, the space in front of the first word included."""
    lengths = t.lengths[ids]
    return t.bytes[_gather(t.ends[ids] - lengths, lengths)].tobytes()


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in parts of bounded size, but for a longer text."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    begin = 0
    while begin < len(texts):
        done = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
        yield texts.slice(begin, end - begin)
        begin = end


def encode_pieces(docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_pieces, pieces, lossless)``: the pieces of each text and whether they decode to it."""
    schema = StructType([docs.schema[id_column], StructField("n_pieces", LongType()),
                         StructField("pieces", ArrayType(IntegerType(), False)),
                         StructField("lossless", BooleanType())])
    rows = docs.select(F.col(id_column), F.col(text_column).alias("text"),
                       F.xxhash64(F.lit(seed).cast("long"), id_column).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _tables(model)
        for batch in batches:
            keys = batch.column(2).to_numpy().view(np.uint64)
            end = 0
            for chunk in _chunks(batch.column(1)):
                begin, end, given = end, end + len(chunk), chunk.to_pylist()
                texts = [x or "" for x in given]
                ids, counts = encode(texts, keys[begin:end], dropout, t)
                whole = "".join(" " + x for x in texts if x).encode("utf-8", "surrogatepass")
                ends = np.cumsum(counts)
                same = [True] * len(texts)
                if decode(ids, t) != whole:
                    same = [decode(ids[e - n:e], t)[1:] == x.encode("utf-8", "surrogatepass")
                            for x, e, n in zip(texts, ends, counts)]
                missing = np.array([x is None for x in given])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)),
                                                 pa.array(ids), mask=pa.array(missing))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(counts, mask=missing), lists,
                     pa.array(np.array(same), mask=missing)], schema.names)

    return rows.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: PieceModel, id_column: str = "doc_id",
                  pieces_column: str = "pieces") -> DataFrame:
    """``(id, text)`` from the piece ids of each row."""
    schema = StructType([encoded.schema[id_column], StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = _tables(model)
        for batch in batches:
            texts = [None if ids is None else decode(np.array(ids, np.int64), t)[1:].decode("utf-8")
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], schema.names)

    return encoded.select(id_column, pieces_column).mapInArrow(run, schema)

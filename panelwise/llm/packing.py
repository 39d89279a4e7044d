"""Packing of documents into training sequences of equal length and similar attention cost.

Every document becomes its token ids and an end id.  A piece of n tokens costs
``n + n * n / QUADRATIC``, as each token attends to those before it in its piece.
Documents are read in chunks of bounded size.  In a chunk:

1. Whole sequences are cut off documents that are longer than a sequence.
2. What is left is assigned in descending length, each piece to the sequence of
   the lowest cost that has room for it.  Where none has, the piece is cut: its
   first part fills the sequence with the most room.
3. There are just as many sequences as the tokens fill.  The rest below a whole
   sequence goes into lengths that are powers of two, so nothing is padded.

A chunk never crosses a task and nothing is shuffled; a task that is run again packs
the same rows in the same way.  The words of a chunk are tokenized once each, since
tokens never reach over a space that a word follows.

Defined results: NULL and empty texts are their end id alone; repeated rows are packed
like any other; columns other than id and text are not read.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: Tokens at which the quadratic part of a piece's cost equals the linear one.
QUADRATIC = 4096
#: Tokens that are packed together, but for a longer document.
CHUNK_TOKENS = 2_000_000
#: Bytes of text that are split into words at a time, but for a longer text.
PART_BYTES = 4_000_000
CACHED_WORDS = 500_000
_WORD = re.compile(r" (?=\S)")
#: A space that no word follows.
_ODD_SPACE = r" (?:[\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"


class WordTokenizer:
    """Token ids of texts from a byte-level tokenizer file, with the words met so far kept."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The places of ``words`` among the known ones, ``self.ends`` telling where the ids of each end."""
        new = [w for w in words if w not in self.known]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = len(self.ends) - 1
            self.ids.extend(found.ids)
            self.ends.append(len(self.ids))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, split: pa.ListArray) -> list[np.ndarray]:
        """The ids of each text, given as the list of its words without the space in front of all but the first."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        every = split.flatten().dictionary_encode()
        words, index = every.dictionary.to_pylist(), every.indices.to_numpy()
        first = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        starting, place = np.unique(index[first], return_inverse=True)
        number = self._numbers([" " + w for w in words])[index]
        number[first] = self._numbers([words[i] for i in starting.tolist()])[place]
        ends, ids = np.array(self.ends), np.array(self.ids, np.uint32)
        lengths = ends[number + 1] - ends[number]
        to = np.cumsum(lengths)
        at = np.arange(to[-1]) + np.repeat(ends[number] - to + lengths, lengths)
        return np.split(ids[at], (to - lengths)[first[1:]])


def token_ids(texts: pa.Array, tokenizer: WordTokenizer) -> Iterator[np.ndarray]:
    """The ids of each of ``texts``."""
    texts = texts.cast(pa.large_string()).fill_null("")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy())
    begin = 0
    while begin < len(texts):
        done = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, done + PART_BYTES, "right")))
        part = texts.slice(begin, end - begin)
        begin = end
        odd = pc.match_substring_regex(part, _ODD_SPACE).to_numpy(zero_copy_only=False)
        found: list[np.ndarray] = [np.empty(0)] * len(part)
        if not odd.all():
            plain = pc.split_pattern(part.filter(pa.array(~odd)), " ")
            for i, ids in zip(np.flatnonzero(~odd), tokenizer.encode(plain)):
                found[i] = ids
        for i in np.flatnonzero(odd):
            words = pa.array([_WORD.split(part[i].as_py())], pa.large_list(pa.large_string()))
            found[i] = tokenizer.encode(words)[0]
        yield from found


def pack(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(item, start, length, sequence, offset)`` of the pieces of items of the given ``lengths``."""
    sequence = 0
    rest: list[tuple[int, int, int]] = []
    for item, n in enumerate(lengths):
        whole = n - n % capacity
        for start in range(0, whole, capacity):
            yield item, start, capacity, sequence, 0
            sequence += 1
        if n > whole:
            rest.append((n - whole, item, whole))
    total = sum(n for n, _, _ in rest)
    room = np.array([capacity] * (total // capacity)
                    + [1 << b for b in reversed(range(capacity.bit_length())) if total % capacity >> b & 1])
    size, cost = room.copy(), np.zeros(len(room))
    for n, item, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while n:
            fitting = np.where(room >= n, cost, np.inf)
            best = int(fitting.argmin())
            if fitting[best] == np.inf:
                best = int(room.argmax())
            taken = min(n, int(room[best]))
            yield item, start, taken, sequence + best, int(size[best] - room[best])
            room[best] -= taken
            cost[best] += taken + taken * taken / QUADRATIC
            n, start = n - taken, start + taken


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, start, length, ids, doc_tokens, sequence_id, offset)`` for every piece of every row.

    ``ids`` holds the piece's token ids as unsigned 32-bit numbers, lowest byte first.
    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's.
    ``tokenizer_path`` is a tokenizer file that every executor can read.
    """
    schema = StructType([docs.schema[id_column], *[StructField(name, LongType()) for name in ("start", "length")],
                         StructField("ids", BinaryType()),
                         *[StructField(name, LongType()) for name in ("doc_tokens", "sequence_id", "offset")]])

    def packed(keys: list, ids: list[np.ndarray], first: int, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        item, start, length, sequence, offset = np.array(list(pack([len(x) for x in ids], capacity))).T
        held = [ids[i][a:a + n].tobytes() for i, a, n in zip(item, start, length)]
        sizes = np.array([len(x) for x in ids])
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[i] for i in item], key_type), pa.array(start), pa.array(length), pa.array(held, pa.binary()),
             pa.array(sizes[item]), pa.array(first + sequence), pa.array(offset)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        first = TaskContext.get().partitionId() << 40  # no task has so many sequences
        keys, ids, size = [], [], 0
        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, found in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), tokenizer)):
                keys.append(key)
                ids.append(np.r_[found, end_id].astype("<u4"))
                size += len(ids[-1])
                if size >= CHUNK_TOKENS:
                    yield from packed(keys, ids, first, key_type)
                    first += size // capacity + capacity.bit_length()
                    keys, ids, size = [], [], 0
        if ids:
            yield from packed(keys, ids, first, key_type)

    return docs.select(id_column, text_column).mapInArrow(run, schema)

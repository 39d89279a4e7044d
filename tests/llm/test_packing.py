"""Packing against the tokenizer library and the laws of a packing, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest

from panelwise.llm.packing import pack, pack_documents

SCHEMA = "doc_id long, text string, start int, ids string, offset string"
TEXTS = ["", None, " ", "  two  spaces  ", "a \n b\n\n c\t", "no-break   space", "日本語 のテキスト 😀", "<|endoftext|> x",
         "it's  we'll 12 3!!", *[" ".join(random.Random(i).choices(["alpha", "beta,", "gamma\n", "δέλτα", "x9"], k=i * 37))
                                 for i in range(30)], "long " * 9000]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(spark, rows, path, **settings):
    docs = spark.createDataFrame([(i, t, 1, "clash", None) for i, t in rows], SCHEMA).repartition(3)
    return pack_documents(docs, path, **settings).collect()


def test_pieces_hold_every_token_once_and_sequences_are_full(spark, tokenizer_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_path)
    got = packed(spark, enumerate(TEXTS), tokenizer_path, capacity=256)
    docs, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        assert r.length * 4 == len(r.ids) > 0
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        pieces = sorted(docs[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:k]) for k in range(len(pieces))]
        size = sum(r.length for r in pieces)
        assert size <= 256 and size & (size - 1) == 0


def test_repeated_ids_and_an_empty_table(spark, tokenizer_path):
    assert packed(spark, [], tokenizer_path) == []
    got = packed(spark, [(1, "same"), (1, "same"), (None, "same")], tokenizer_path)
    assert sum(r.length for r in got) == 3 * got[0].doc_tokens


def test_costs_are_balanced():
    draw = random.Random(1)
    lengths = [draw.randint(1, 300) for _ in range(4000)]
    costs, in_order = collections.Counter(), collections.Counter()
    for _, _, n, sequence, _ in pack(lengths, 2048):
        costs[sequence] += n * n
    at = 0
    for n in lengths:  # in the order given, cut at every end of a sequence
        while n:
            taken = min(n, 2048 - at % 2048)
            in_order[at // 2048] += taken * taken
            at, n = at + taken, n - taken
    whole = len(costs) - 11
    assert np.std(list(costs.values())[:whole]) < 0.5 * np.std(list(in_order.values())[:whole])

"""The filter audit against a direct count in every order, with files that arrive in the wrong order of ids."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from panelwise.llm.filter_audit import count_failures, filter_orders
from panelwise.sources.storage import new_location, subpath
from panelwise.streaming.jobs import read_stream

SCHEMA = "doc_id long, text string, lang string, part string, n int"
LABELS = "doc_id long, quality int, toxic int"
TEXTS = [" ".join(f"w{i}" for i in range(250)), "few words", "echo " * 300, "SHOUTED " * 5 + "x" * 900,
         "some $ sign", "", None, " \n", " ".join(f"v{i}" for i in range(220)) + " #"]


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in (
        ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)), ("D", re.search(r"[#$%&*|]", text))) if fails)


@pytest.mark.parametrize("files_at_once", [1, None])
def test_every_order_matches_a_direct_count(spark, files_at_once):
    # later files hold smaller ids of the same texts, so earlier counts have to be retracted
    files = [[(1000 * (3 - k) + i, TEXTS[i % len(TEXTS)], ["en", None, ""][i % 3] if i % 5 else "de", "clash", 1)
              for i in range(7 * k, 7 * k + 20)] for k in range(3)]
    files[1].append((5, "only once", "en", None, None))
    rows = [row for file in files for row in file]
    labels = [(row[0], row[0] % 2, int(row[0] % 3 == 0)) for row in rows[::2]] + [(99999, 1, 1), (rows[1][0], None, None)]
    folder = new_location(spark, "filter_audit_test")
    for file in files:
        spark.createDataFrame(file, SCHEMA).coalesce(1).write.mode("append").parquet(subpath(folder, "docs"))
    docs = read_stream(spark, subpath(folder, "docs"), spark.createDataFrame([], SCHEMA).schema, files_at_once)
    counters = count_failures(docs, spark.createDataFrame(labels, LABELS), subpath(folder, "audit"), expected=200)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_orders(counters).collect()}

    first = {}
    for doc, text, *_ in rows:
        first[text or ""] = min(doc, first.get(text or "", doc))
    marks = {doc: (quality == 1, toxic == 1) for doc, quality, toxic in labels}
    docs = [(lang or "", failed(text or "") + "E" * (first[text or ""] < doc), *marks.get(doc, (False, False)))
            for doc, text, lang, *_ in rows]
    want, removed = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = sum(d[0] == part and name in d[1] for d in docs)
                want[part, "".join(order), step + 1] = (
                    len(left), len(out), failing - len(out), sum(d[:2] == (part, name) for d in docs),
                    sum(d[2] for d in out), sum(d[3] for d in out))
                removed[part, name] += len(out)
    assert got == {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_no_documents(spark):
    folder = new_location(spark, "filter_audit_test")
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(subpath(folder, "docs"))
    docs = read_stream(spark, subpath(folder, "docs"), empty.schema)
    labels = spark.createDataFrame([], LABELS)
    assert filter_orders(count_failures(docs, labels, subpath(folder, "audit"), expected=0)).count() == 0

"""Corpus operators against brute force on small made-up rows, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.llm import line_dedup
from panelwise.llm.components import components
from panelwise.llm.decontamination import benchmark_passages, drop_contaminated
from panelwise.llm.licence_texts import known_texts
from panelwise.llm.licences import find_licences, known_digests, licence_table
from panelwise.llm.line_dedup import drop_repeated_lines, repeated_lines
from panelwise.llm.near_duplicates import drop_near_duplicates, near_duplicates
from panelwise.llm.page_text import extract_text
from panelwise.llm.pieces import (
    PieceModel, _alike, _tables, decode_pieces, encode, encode_pieces, segment)
from panelwise.llm.repetition import keep_varied, measure, repetition_report
from panelwise.llm.sharding import regular_tree, shard_plan, with_new_region
from panelwise.llm.substrings import duplicated_substrings
from panelwise.llm.toxicity import toxicity_scores, train
from panelwise.sources.storage import pin

SCHEMA = "doc_id long, text string, digest string, n int, value string, entry string"
VOCABULARY = [f"w{i}" for i in range(4000)]


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def edited(text: str, *places: int) -> str:
    parts = text.split(" ")
    for i in places:
        parts[i] = "changed"
    return " ".join(parts)


# made-up documents: originals, copies, near copies, then odd rows
TEXTS = [*map(prose, range(8)), prose(0), edited(prose(1), 3), edited(prose(1), 40), edited(prose(2), 5, 20, 40),
         "short text", "short text", "", None, "\n\n", " ", "Ünï çødé " * 30, "x" * 3000,
         prose(3) + "\n" + prose(90), prose(91) + "\n" + prose(4)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1, "clash", "clash") for i, t in enumerate(TEXTS)]
    rows += [(0, TEXTS[0], "clash", 1, None, None), (None, prose(5), None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids(df, column="doc_id"):
    return sorted(r[0] for r in df.select(column).collect() if r[0] is not None)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_every_operator_takes_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, prose(0, 20))], "item_id long, text string")
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tree = regular_tree(2, 1, 2)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for out in (repetition_report(empty), keep_varied(empty), find_licences(empty), repeated_lines(empty),
                drop_repeated_lines(empty), near_duplicates(empty), benchmark_passages(empty, items),
                encode_pieces(empty, model), duplicated_substrings(empty), extract_text(pages),
                toxicity_scores(empty, train(empty, labels)), shard_plan(empty, tree, tree)):
        assert out.count() == 0


def test_repetition_measures():
    text = "a b c d e x a b c d e y\nline one\nline one\n#|"
    n, chars, symbols, lines, repeated, *_, failed, kept = measure(text)
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert (n, chars, symbols, lines, repeated) == (len(words), sum(map(len, words)), 2, 1, len(inside))
    assert failed and not kept
    assert measure(prose(1))[-1] and measure(None)[-2] and measure(" ".join(["echo"] * 50))[-2]


def test_quality_filter_keeps_columns_and_clean_rows(docs):
    out = keep_varied(docs)
    assert out.columns == docs.columns
    assert set(range(12)) <= set(ids(out)) and not {12, 14, 15} & set(ids(out))


def test_licences_by_text_and_line(spark):
    rows = [(1, "Copyright (c) 2020 Somebody\nReleased under the MIT LICENCE"), (2, "released under the mit license!!"),
            (3, "this is released under the MIT license, they say"), (4, None), (5, "")]
    got = {tuple(r) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT", "text", None), (1, "MIT", "line", 2), (2, "MIT", "text", None)}


def test_full_licences_and_headers_are_found(spark):
    texts = collections.defaultdict(list)
    for name, text in known_texts():
        texts[name].append(text)
    full = {name: max(texts[name], key=len) for name in (
        "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause", "CC0-1.0", "Unlicense")}
    rows = [*full.items(), ("header", '# Licensed under the Apache License, Version 2.0 (the "License");\nimport os')]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = {(r.doc_id, r.license_id) for r in find_licences(docs).where("scope = 'text' or doc_id = 'header'").collect()}
    assert got == {(name, name) for name in full} | {("header", "Apache-2.0")}
    own = spark.createDataFrame([("own", "My terms")], "license_id string, body string")
    mine = spark.createDataFrame([("a", "my terms."), ("b", full["GPL-3.0"])], "doc_id string, text string")
    assert [r.license_id for r in find_licences(mine, known=own).collect()] == ["own"]


def test_copyright_lines_without_a_year_do_not_hide_a_licence(spark):
    body = next(text for name, text in known_texts() if name == "MIT")
    # made-up holders
    heads = ["Copyright Example, Inc. and other contributors.", "MIT License\n\nCopyright (c) The Example Authors 2020",
             "(c) Example", "Copyright Example Ltd, 2019\nCopyright Other Example\nAll rights reserved.\n", "© Example"]
    rows = [*enumerate(f"{head}\n\n{body}" for head in heads), (9, "Copyright Example\nNo licence\n" + body),
            (10, body.replace("OR COPYRIGHT HOLDERS BE", "OR\nCOPYRIGHT HOLDERS BE"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert ids(find_licences(docs).where("scope = 'text'")) == [0, 1, 2, 3, 4, 10]


def test_bullets_and_named_holders_do_not_hide_a_licence(spark):
    bsd = max((t for n, t in known_texts() if n == "BSD-3-Clause"), key=len)
    bullets = re.sub(r"(?m)^\d\. ", "* ", bsd)
    # made-up holders
    named = re.sub(r"(?i)the name of [^.]*? nor", "the name of Example Widgets, Inc. nor", bsd)
    liable = re.sub(r"(?s)IN NO EVENT SHALL.*?BE\s+LIABLE", "IN NO EVENT SHALL EXAMPLE LTD. BE LIABLE", bullets)
    comment = "/*\n" + re.sub("(?m)^", " * ", named.replace("1. ", "(a) ").replace("2. ", "(b) ")) + "\n */"
    rows = [bsd, bullets, named, liable, comment, " ".join(bsd.split()), bsd.replace("retain", "remove"),
            "The BSD licence says: neither the name of the holder nor the names of its contributors may be used."]
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    got = find_licences(docs).where("scope = 'text'")
    assert ids(got) == [0, 1, 2, 3, 4, 5] and {r.license_id for r in got.collect()} == {"BSD-3-Clause"}
    digests = known_digests(licence_table(spark)).groupBy("digest").count()
    assert digests.where("count > 1").isEmpty()  # no two licences have become one


def test_repeated_lines_match_brute_force(docs):
    lines = [((i, k), shingles(x)) for i, t in enumerate(TEXTS) for k, x in enumerate((t or "").split("\n"))
             if x.split()]
    want = {b for n, (b, y) in enumerate(lines) for _, x in lines[:n] if 5 * len(x & y) >= 4 * len(x | y)}
    numbered = docs.where("doc_id is not null")
    assert {(r.doc_id, r.line) for r in repeated_lines(numbered).collect()} == want
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert kept[8] == "" and kept[0] == TEXTS[0] and kept[15] is None and kept[20] == prose(90)


def test_lines_are_split_at_a_character_whatever_their_spaces(spark):
    spaces = "\t\x0b\x0c\r "
    texts = ["one two three four five six", *(f"{x}One{x}two{x}{x}three four{x}five six{x}" for x in spaces), spaces]
    lines = line_dedup._lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), "doc_id", "text")
    assert [r.n for r in lines.groupBy("entry").agg(F.count("id").alias("n")).collect()] == [6]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert ",  , -1)" in plan and "]+, -1)" not in plan


def test_sets_of_lines_are_not_shuffled_to_find_their_copies(spark, docs, monkeypatch):
    plans = []

    def pinned(table):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return pin(table)

    monkeypatch.setattr(line_dedup, "pin", pinned)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated_lines(docs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sets = next(plan for plan in plans if "bits0" in plan)
    assert "Join" in sets and "Exchange" not in sets.split("Join")[0]


def test_texts_of_lines_without_a_candidate_are_held_back(spark):
    docs = spark.createDataFrame([(i, f"{prose(i, 5)}\n{prose(-i, 5)}") for i in range(1000)], "doc_id long, text string")
    wanted = spark.createDataFrame([((i, 1),) for i in (3, 500, 999)], "key struct<id: long, line: int>")
    got = {tuple(r.key): r.body for r in line_dedup._wanted_lines(docs, wanted, "doc_id", "text").collect()}
    assert {(i, 1): prose(-i, 5) for i in (3, 500, 999)}.items() <= got.items() and len(got) < 10


def test_near_duplicates_match_brute_force(docs):
    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {i: (group[i], len(sets[i])) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert set(ids(drop_near_duplicates(docs, 85))) == {i for i in group if group[i] == i}


def test_a_large_family_is_compared_in_parts(spark, monkeypatch):
    # half of each text is the same everywhere, so the centre of the family links only its own kind
    texts = [prose(500, 60) + " " + edited(prose(501 + kind, 60), *random.Random(i).sample(range(60), i % 3))
             for i, kind in enumerate([*range(8)] * 6)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    sets = [*map(shingles, texts)]
    near = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if 100 * len(x & y) >= 85 * len(x | y)}
    want = [*range(len(texts))]
    for _ in want:
        for a, b in near:
            want[a] = want[b] = min(want[a], want[b])
    monkeypatch.setattr("panelwise.llm.near_duplicates.PART_MEMBERS", 5)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want and 1 < len(set(want)) < len(texts)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_benchmark_passages_are_found_and_clean_documents_stay(spark):
    item = prose(500, 40)
    rows = [(1, prose(1) + " " + item.upper() + "! " + prose(2)), (2, prose(3)), (3, edited(item, 1)),
            (4, None), (5, ""), (6, " ".join(item.split()[:15]) + " " + prose(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, "two words"), (11, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word) for r in benchmark_passages(docs, items).collect()}
    assert got == {(1, 9, 60), (3, 9, 0)}
    assert ids(drop_contaminated(docs, items)) == [2, 4, 5, 6]


def test_benchmark_passages_match_brute_force_near_the_threshold(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 12))) for _ in range(4000)]
    items = {i: rng.choices(names, k=rng.randint(20, 80)) for i in range(150)}

    def weighed(words):
        return {tuple(words[i:i + 5]): len("".join(words[i:i + 5])) for i in range(len(words) - 4)}

    docs, similar = {}, {}
    for i, item in items.items():
        for copy in range(4):  # one changed word takes up to five shingles with it
            changed = list(item)
            for at in rng.sample(range(len(item)), rng.randint(0, max(1, len(item) // 25))):
                changed[at] = "changed"
            docs[10 * i + copy] = rng.choices(names, k=30) + changed + rng.choices(names, k=30)
            x, y = weighed(item), weighed(changed)
            both = sum(x[k] for k in x.keys() & y)
            similar[10 * i + copy, i] = both / (sum(x.values()) + sum(y.values()) - both)
    got = {(r.doc_id, r.item_id) for r in benchmark_passages(
        spark.createDataFrame([(k, " ".join(w)) for k, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")).collect()}
    want = {pair for pair, share in similar.items() if share >= 0.8}
    close = {pair for pair in want if similar[pair] < 0.87}
    assert got <= want and len(close) > 80
    assert len(got & close) >= 0.95 * len(close) and len(got) >= 0.98 * len(want)


def test_short_items_and_items_without_spaces_are_found(spark):
    item = "日本の首都はどこですか"
    docs = spark.createDataFrame([(1, "Say: two WORDS, again two words"), (2, "two other words"), (3, "問題" + item + "東京")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "two words"), (2, item), (3, "?"), (4, "again"), (5, "say two")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word) for r in benchmark_passages(docs, items).collect()}
    assert got == {(1, 1, 1), (3, 2, 2)}


def test_pieces_decode_losslessly_and_follow_the_library_without_dropout(spark, docs):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = PieceModel.load(path), sentencepiece.SentencePieceProcessor(model_file=path)
    plain = encode_pieces(docs, model, dropout=0.0).where("doc_id is not null").collect()
    assert all(r.pieces == (None if TEXTS[r.doc_id] is None else library.encode(TEXTS[r.doc_id])) for r in plain)
    odd = spark.createDataFrame([(1, "▁ a  ▁b <s> \t\n 😀 "), (2, prose(1, 2000)), (3, "")], "doc_id long, text string")
    first, again, other = (encode_pieces(odd, model, 0.3, seed) for seed in (1, 1, 2))
    assert first.collect() == again.collect() != other.collect()
    assert decode_pieces(other, model).orderBy("doc_id").collect() == odd.orderBy("doc_id").collect()
    assert all(r.lossless for r in first.collect())


def test_every_occurrence_of_a_word_draws_its_own_dropout(spark):
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(i, " ".join(["international"] * 50)) for i in range(40)]
    got = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string"), model, 0.1, 1).collect()
    t, plain = _tables(model), encode(["international"], np.zeros(1, np.uint64), 0.0, t=_tables(model))[0].tolist()
    assert len({tuple(r.pieces) for r in got}) == 40
    whole = sum(r.pieces.count(plain[0]) for r in got)
    assert len(plain) == 1 and 0 < whole < 2000 and all(r.lossless for r in got)
    # occurrences segmented together equal those segmented one by one
    words, draws = ["international", "unbelievable", "of", "x" * 60] * 500, np.arange(2000, dtype=np.uint64) * 977
    index = np.tile(np.arange(4), 500)
    chosen, same = _alike(index, draws, words[:4], 0.1, t)
    each, sizes = segment(words, draws, 0.1, t)
    one, widths = segment([words[i] for i in chosen], draws[chosen], 0.1, t)
    parts = np.split(one, np.cumsum(widths)[:-1])
    assert len(chosen) < 1500 and np.concatenate([parts[i] for i in same]).tolist() == each.tolist()


def removed_as_by_brute_force(spark, texts, **settings):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(x[i:i + 400] for x in data for i in range(len(x) - 399))
    for r in duplicated_substrings(docs, **settings).collect():
        x = data[r.doc_id]
        gone = {i + k for i in range(len(x) - 399) if seen[x[i:i + 400]] > 1 for k in range(400)}
        kept = bytes(b for i, b in enumerate(x) if i not in gone)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(x), len(gone), hashlib.sha256(kept).hexdigest())
        assert r.n_spans == sum(i - 1 not in gone for i in gone)


def test_duplicated_substrings_match_brute_force(spark):
    shared, long = prose(7, 150), prose(8, 400)
    texts = [prose(1, 100) + shared + "é", shared + prose(2, 90), long, long, long[:700] + "?" + long[701:], "short",
             None, "", "ab" * 900]
    removed_as_by_brute_force(spark, texts)


def test_a_passage_shared_by_many_texts_is_not_indexed_in_one_piece(spark):
    passage = prose(7, 120)
    texts = [prose(i + 100, 90) + " " + passage + " " + prose(i + 200, 90) for i in range(40)]
    removed_as_by_brute_force(spark, texts, index_bytes=4000)


def test_toxicity_learns_from_labels_and_scores_odd_texts(spark):
    # made-up insults stand in for toxic language
    rows = [(i, prose(i) + (" you awful blockhead " if i % 4 == 0 else " ") + prose(i + 5000), int(i % 4 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(300, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, train(docs, labels)).collect()}
    assert sum(got[i].predicted == y for i, _, y in rows if i >= 300) >= 98
    assert got[900].score == got[901].score and got[900].predicted == 0
    clashing = docs.selectExpr("*", "text as id", "doc_id as toxic"), labels.selectExpr("*", "'x' as text", "1 as id")
    again = toxicity_scores(clashing[0], train(*clashing))
    assert {r.doc_id: round(r.score, 9) for r in again.collect()} == {i: round(r.score, 9) for i, r in got.items()}


def test_page_text_is_the_article(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li>Menu</li></ul></nav><div class='ad'>Buy"
            "</div><{0}><h1>Head</h1><p>One &amp; <b>t</b>wo<br>three<p>four</{0}><div id=comments>Hm</div>"
            "<footer>Foot</footer></body></html>")
    rows = [(1, "http://a.example/1", page.format("article")), (2, "http://a.example/2", page.format("article")),
            (3, "http://b.example/", page.format("div")), (4, None, "plain &lt;text"), (5, "x", None), (6, "x", "")]
    got = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    body = "Head One & two three four"
    assert got == {1: body, 2: body, 3: body, 4: "plain <text", 5: "", 6: ""}


def page_texts(spark, pages, least_pages=3):
    rows = [(i, "http://a.example/", page) for i, page in enumerate(pages)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = extract_text(docs, least_pages=least_pages).collect()
    return [r.text for r in sorted(got)]


def test_template_text_is_dropped_inside_articles_and_despite_odd_pages(spark):
    page = "<body><article><h1>{0}</h1><p>{1}</p><div>Follow us everywhere</div></article></body>"
    texts = [(f"Title {i}", prose(i)) for i in range(4)]
    pages = [page.format(*x) for x in texts] + ["", "<table><tr><td>Built otherwise</table>"]
    assert page_texts(spark, pages) == [" ".join(x) for x in texts] + ["", "Built otherwise"]


def test_an_article_in_several_slots_is_whole(spark):
    page = ("<body><div><div><h1>Title {0}</h1></div><div>First {0}</div><section>{1}</section>"
            "<blockquote>Quote {0}</blockquote><div>Last {0}</div></div><div>All rights reserved</div></body>")
    want = [f"Title {i} First {i} {prose(i)} Quote {i} Last {i}" for i in range(3)]
    assert page_texts(spark, [page.format(i, prose(i)) for i in range(3)]) == want
    assert page_texts(spark, [page.format(0, prose(0))]) == [want[0] + " All rights reserved"]


def test_names_hide_only_what_is_no_part_of_the_article(spark):
    pages = ["<article><header><h1>Head</h1></header><h2 id='related-work'>Related work</h2>"
             "<figure><img><figcaption>Chart</figcaption></figure></article>",
             "<div><p>One<p class='ad'>Buy<p>Two</p><p>Three</p><ul><li class='promo'>Buy<li>Four</ul></div>",
             "<article>Text</article><section class='comments'><article>Hm</article></section><aside><article>Ha",
             "<div class='with-sidebar'><div class='ad'>Buy<article>Text</article></div>"]
    got = [page_texts(spark, [page])[0] for page in pages]
    assert got == ["Head Related work Chart", "One Two Three Four", "Text", "Text"]


def test_class_names_are_read_as_a_whole(spark):
    kept = ["content comments-open", "entry ad-free", "post social-post", "story share-enabled", "no-sidebar"]
    gone = ["ad-box", "site-header", "comment-list", "cookie_banner_2", "related-posts", "main-nav wide"]
    page = "<body><div class='{}'><p>Words</p></div></body>"
    assert page_texts(spark, [page.format(x) for x in kept + gone]) == ["Words"] * len(kept) + [""] * len(gone)


def test_text_that_few_pages_share_stays_whatever_the_size_of_the_host(spark):
    page = "<body><div>{0}</div><div class='{1}'>A sentence of both</div></body>"
    pages = [page.format(prose(i), "x" if i < 2 else f"y{'z' * i}") for i in range(30)]
    assert all(text.endswith("A sentence of both") for text in page_texts(spark, pages) + page_texts(spark, pages[:2]))


def test_shards_are_gapless_and_growth_moves_rows_only_into_the_new_one(spark, docs):
    tree = regular_tree(2, 2, 4)
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")).unionByName(
        docs.select("doc_id", "text"))
    got = shard_plan(many, tree, with_new_region(tree, "new", 16)).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(16))
    assert max(map(len, slots.values())) < 1.4 * len(got) / 16
    assert {(r.size, r.text_crc32) for r in got if r.doc_id == 3999} == {(3, zlib.crc32("é".encode()))}

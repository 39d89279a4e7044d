"""Spelling groups against a comparison of all words with all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from panelwise.llm.spelling import grams, letter_runs, spelling_groups


def edited(word, draw, letters):
    at, kind = draw.randrange(len(word)), draw.choice("idr")
    return word[:at] + ("" if kind == "d" else draw.choice(letters)) + word[at + (kind != "i"):]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def test_near_words_share_as_many_grams_as_promised():
    draw = random.Random(3)
    for _ in range(3000):
        letters = draw.choice(["ab", "abcde"])
        frequent = frozenset("".join(draw.choices(letters, k=k)) for k in (2, 2, 2, 3, 3, 4))
        frequent |= {g[:k] for g in frequent for k in (2, 3)}
        word = "".join(draw.choices(letters, k=draw.randint(6, 12)))
        other = edited(word, draw, letters)
        if len(other) >= 6:
            (one, least), (two, least_too) = grams(word, frequent), grams(other, frequent)
            assert least >= 1 and len(set(one) & set(two)) >= max(least, least_too)


def test_groups_match_brute_force(spark):
    draw = random.Random(4)
    counts: Counter = Counter({"aaaaaaa": 900, "aaaaaa": 100, "aaaaaaaa": 5, "éàüéàü": 30, "éàüéàx": 5, "seldom": 4, "short": 99,
                               "zzzzzz": 1000, "zzzzzy": 100, "zzzzyy": 10})
    for _ in range(60):
        word = "".join(draw.choices("abcdeé", k=draw.randint(6, 9)))
        counts[word] += draw.choice([20, 200, 2000])
        for _ in range(5):
            counts[edited(word, draw, "abcdeé")] += draw.randint(3, 60)
    rows = [(word, None) for word, n in counts.items() for _ in range(n)] + [(None, "x")]
    got = {r.word: tuple(r)[1:] for r in spelling_groups(spark.createDataFrame(rows, "word string, n string")).collect()}

    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    best = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    form = {w: v for w, v in best.items() if known[v] >= 5 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert got == {w: (form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert any(root(w) != v for w, v in form.items())


def test_runs_of_letters_and_no_words(spark):
    docs = spark.createDataFrame([(1, "Éa B-c9d ÀÉ"), (2, None), (3, ""), (3, "x")], "doc_id long, text string")
    assert sorted(tuple(r) for r in letter_runs(docs).collect()) == [
        (1, "b"), (1, "c"), (1, "d"), (1, "ÀÉ"), (1, "Éa"), (3, "x")]
    assert spelling_groups(letter_runs(docs)).count() == 0

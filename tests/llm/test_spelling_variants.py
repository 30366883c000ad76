"""Spelling variants against a comparison of all pairs of words, over made-up words."""

import random

import pytest

from feedstar.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts, dominance):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= dominance * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.randint(1, 40) for _ in range(500)}
    words |= {"x" * 3000: 4, "x" * 2999 + "y": 9, "aaaaaaa": 200, "zzzzz": 1}
    return words


@pytest.mark.parametrize("chunk,min_length,min_count", [(sv.CHUNK, 1, 1), (20, 1, 1), (sv.CHUNK, 5, 3)])
def test_variants_match_all_pairs(spark, counts, monkeypatch, chunk, min_length, min_count):
    monkeypatch.setattr(sv, "CHUNK", chunk)
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").selectExpr("word", "1 AS n", "explode(sequence(1, n)) AS form")
    kept = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    got = {r.word: tuple(r)[1:] for r in sv.spelling_variants(rows, min_length, min_count).collect()}
    assert got == expected(kept, 2)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Ab-ÉCOLE, 3x\nab"), (2, None), (3, ""), (4, "...")], "doc_id int, text string")
    assert sorted((r.doc_id, r.word) for r in sv.words_of(docs).collect()) == [(1, "ab"), (1, "ab"), (1, "x"), (1, "École")]


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "doc_id long, word string")).collect() == []

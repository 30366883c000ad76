"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows.

The insulting and garbled texts below are invented for these tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from feedstar.llm import decontamination, main_text, packing, quality, repeated_text, sharding, similar_texts, tool_calls, top_scores, toxicity

DOCS = "doc_id long, text string, source string, tag string, kept string, node long"
WORDS = [a + b for a in "ba de fi go lu ma ne po ra so tu vi".split() for b in "l n r s t nd rk mp sh th".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def documents(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", None, 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 40, 80, 200, 400)]
    edited = [b.replace(" ba", " xx", 1) for b in base]
    shared = prose(rng, 60)
    around = [prose(rng, 30) + " " + shared + " " + prose(rng, 30) for _ in range(6)]
    return [None, "", "  \n", "Short", *base, *base, *edited, *around, "ab" * 500, "word " * 300, "é" * 120, "é" * 120, None]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("n_words,threshold", [(4, 0.85), (5, 0.8)])
def test_similar_groups_match_all_pairs(spark, texts, n_words, threshold):
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[i : i + n_words]) for i in range(max(1, len(w) - n_words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= threshold * len(a | b) - 1e-9:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_groups(documents(spark, texts), n_words, threshold).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def expected_removal(texts, length=100):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = [True] * length
            seen.add(data[k : k + length])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        out[i] = (len(data), sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone], strict=False)), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("shard_bytes", [4 << 20, 2000])
def test_repeated_text_matches_a_scan(spark, texts, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard_bytes)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_text.remove_repeats(documents(spark, texts)).collect()}
    assert got == expected_removal(texts)


def test_cutting_repeats_keeps_columns_and_other_rows(spark, texts):
    docs = documents(spark, texts)
    left = repeated_text.without_repeats(docs)
    assert left.columns == docs.columns
    got = {r.doc_id: r.text for r in left.collect()}
    assert got[3] == "Short" and got[0] is None and got[8] == texts[8] and 13 not in got


def test_a_row_stored_twice_keeps_its_first_passage(spark):
    rng = random.Random(8)
    shared, ends = prose(rng, 60), [prose(rng, 30) for _ in range(2)]
    rows = [(1, shared + ends[0]), (1, shared + ends[0]), (2, shared + ends[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, repeated_text.without_repeats(docs).collect())) == [rows[0], rows[1], (2, ends[1])]


def test_cutting_repeats_stores_no_whole_texts(spark, texts, monkeypatch):
    stored = []
    store = repeated_text.stage_table
    monkeypatch.setattr(repeated_text, "stage_table", lambda spark, df, label: stored.append(df.columns) or store(spark, df, label))
    assert repeated_text.without_repeats(documents(spark, texts)).count() > 0
    assert stored and not any("text" in columns for columns in stored)


def test_texts_with_equal_hashes_are_both_kept(spark, texts, monkeypatch):
    """All hashes of whole texts are made equal here."""
    docs = documents(spark, texts)
    want = sorted(map(str, repeated_text.remove_repeats(docs).drop("tag").collect()))
    monkeypatch.setattr(repeated_text, "text_tag", lambda text: F.lit(1).cast("long"))
    assert sorted(map(str, repeated_text.remove_repeats(docs).drop("tag").collect())) == want


def test_documents_without_an_id_are_cleaned_too(spark):
    rng = random.Random(9)
    first, passage, item, own = prose(rng, 80), prose(rng, 60), prose(rng, 24), prose(rng, 50)
    rows = [(1, first), (2, passage + own), (None, first), (None, passage + "Éa"), (None, own[::-1] + " " + item), (None, "Clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def left(found):
        return {(r.doc_id, r.text) for r in found.collect()}

    assert left(similar_texts.keep_one_of_each(docs)) == {*rows} - {rows[2]}
    assert left(repeated_text.without_repeats(docs)) == {*rows[:2], (None, "Éa"), *rows[4:]}
    assert left(decontamination.drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))) == {*rows} - {rows[4]}
    removed = {(r.doc_id, r.n_removed) for r in repeated_text.remove_repeats(docs).collect()}
    assert removed == {(1, 0), (2, 0), (None, len(first)), (None, len(passage)), (None, 0)}


def test_packing_restores_every_document(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(packing.tokenize(documents(spark, texts), packing.default_ranks(), length=64, keep_ids=True), length=64)
    assert all(len(r.ids) <= 64 for r in packing.sequences(rows).collect())
    rows = sorted(rows.collect(), key=lambda r: (r.doc_id, r.piece))
    found, places = {}, {}
    for r in rows:
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id] += r.ids
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= -(-sum(map(len, found.values())) // 64) + 1


def test_the_pipeline_ends_with_token_ids(spark, texts):
    tokenizer = packing.load_tokenizer(open(packing.default_ranks(), "rb").read())
    packed = corpus_pipeline.packed_sequences(spark, documents(spark, texts), "")
    found = "".join(tokenizer.decode(r.ids) for r in packing.sequences(packed).collect())
    assert all(t in found for t in texts if t)


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, [float(x) for x in rng.normal(size=8) / 3]) for i in range(60)]
    vectors += [(100 + i, vectors[3][1]) for i in range(9)] + [(200, None), (210, [None] * 8), (220, [float("nan")] * 8), (None, vectors[0][1])]
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors if i is not None and i < 200}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    for block in (8192, 3):
        got = top_scores.top_scores(df, top_scores.F.col("vec_id") % 10 == 0, block_queries=block).collect()
        assert sorted(map(tuple, got)) == sorted(expected)
    assert top_scores.top_scores(df.limit(0), top_scores.F.lit(True)).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark):
    rng = random.Random(1)
    items = [prose(rng, 12) + " " + prose(rng, 12) for _ in range(30)]
    texts = [prose(rng, 90) for _ in range(20)] + [prose(rng, 70) + " " + t.upper() + " " + prose(rng, 70) for t in items] + [None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark, block_items=7).collect()} == {(20 + i, i) for i in range(30)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()} == {*range(20), 50, 51}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_found():
    rng = random.Random(4)
    items = [" ".join(rng.sample(WORDS, n)) for n in (1, 2, 3, 4, 5, 6)] + ["東京の人口は何人ですか。約千四百万人です。", "水の沸点"]
    index = decontamination.Index([*enumerate(items), *((100 + i, prose(rng, 40)) for i in range(20))])
    least, overlap = decontamination.MIN_SCORE, decontamination.MIN_OVERLAP
    other = [" ".join(w + "x" for w in prose(rng, 60).rstrip(".").split()) for _ in range(2)]
    for i, item in enumerate(items):
        text = f"{other[0]} {item}, {other[1]}" if item.isascii() else f"今日は晴れです。{item}明日は雨です。"
        assert i in [x[0] for x in index.leaks(text, least, overlap)]
        if 1 < i < 5:
            apart = " and ".join(item.split())
            assert i not in [x[0] for x in index.leaks(f"{other[0]} {apart} {other[1]}", least, overlap)]


def test_shards_split_only_where_they_must(spark, monkeypatch):
    """Against a directory that grows bucket by bucket."""
    monkeypatch.setattr(sharding, "SPARE_BITS", 1)
    monkeypatch.setattr(sharding, "COPIES", 7)
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(300)] + [(7, "x" * 90)] * 30 + [(None, None), (1000, "x" * 5000)], "doc_id long, text string")
    got = [(r.shard, r.n_bytes) for r in sharding.assign_shards(docs, 600).collect()]
    assert sorted(n for _, n in got) == sorted(len(r.text or "") for r in docs.collect())
    shards = {s: [n for t, n in got if t == s] for s, _ in got}
    assert all(sum(x) <= 600 or len(x) == 1 for x in shards.values())
    for shard in shards:
        assert not any(s != shard and s.startswith(shard) for s in shards)
        together = [n for s, n in got if s.startswith(shard[:-1])]
        assert shard == "" or (sum(together) > 600 and len(together) > 1)


def test_shards_keep_their_limit_even_for_copies(spark):
    rows = [(7, "x" * 50)] * 100 + [(i, "y" * (i % 40)) for i in range(200)] + [(None, None), (500, "z" * 900)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 400).collect()
    assert sorted((r.doc_id or -1, r.n_bytes) for r in got) == sorted((i or -1, len(t or "")) for i, t in rows)
    size, names = {}, {r.shard for r in got}
    for r in got:
        size.setdefault(r.shard, []).append(r.n_bytes)
    assert all(sum(s) <= 400 or len(s) == 1 for s in size.values())
    assert not any(a != b and b.startswith(a) for a in names for b in names)


@pytest.mark.parametrize("operator,label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_documents(spark, tmp_path, operator, label):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text, bad = " ".join(prose(rng, 12) for _ in range(5)), i % 4 == 0
        if bad:
            text = text.replace(". ", ". You zorbl" + rng.choice(["ed", "ing", "er"]) + " fool. ", 1) if label == "toxic" else " ".join(w + "%%#" for w in text.split())
        rows.append((i, text, int(bad) if label == "toxic" else int(not bad)))
    spark.createDataFrame([*[(i, t) for i, t, _ in rows], (900, None), (901, "")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([*[(i, y) for i, _, y in rows], (None, 1), (5, None)], f"doc_id long, {label} int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in operator.score_documents(spark, str(tmp_path)).collect()}
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(got) == 602 and len(held) > 80 and np.mean([a == b for a, b in held]) > 0.97
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    if label == "toxic":
        i, text, _ = rows[4]
        assert ["zorbl" in text[s.start : s.end] for s in got[i].offending] == [True]


def test_main_text_of_pages(spark):
    article = "<article><h1>Head &amp; tail</h1><p>First <b>bo</b>ld\n line.<br>Next<p>One.</article>"
    page = f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy a lot of things now.</div>{article}<section class=comments><p>I liked this one a lot.</section><footer>(c)"
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<article><p>Cut of")]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("Head & tail First bold line. Next One.", 38), 2: ("", 0), 3: ("", 0), 4: ("Cut of", 6)}


PROSE = "The river rose by two metres during the night, and the old bridge at the mill had to be closed to all traffic until the water fell again."


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><p>{}",
    "<body><form><input name=q><div><p>{}</div><form><p>Search</form>",
    "<body><button>Menu<article><p>{}</article><button>Top</button>",
    "<body><select><option>A</select><select><div><p>{}</div>",
    "<body><form id=page><nav><a href=/>Home</a></nav><div><p>{}</div><select><option>A</select></form>",
    "<body><form><main><p>{}</main></form>",
    "<body><video src=v><div><p>{}</div><form><p>Leave us your address and we write to you.</form>",
])
def test_elements_without_prose_leave_the_article(page):
    assert PROSE in main_text.main_text(page.format(PROSE), main_text.trained_tree())


@pytest.mark.parametrize("page", [
    '<div id="main" class="with-sidebar"><p>{}</div>',
    '<div class="post no-comments"><p>{}</div>',
    '<div class="story sidebar"><p>{}</div>',
    '<div class="comments-open"><article><p>{}</article></div>',
])
def test_names_of_what_a_page_has_leave_the_article(page):
    assert main_text.main_text(page.format(PROSE), main_text.trained_tree()) == PROSE


@pytest.mark.parametrize("page", [
    '<section class="comments"><article class="comment"><p>{}</article></section>',
    '<div id="comments"><article><p>{}</article></div>',
    '<article class="comment"><p>{}</article>',
    '<article><p>One.<div class="post-comments"><div class="entry"><p>{}</div></div></article>',
])
def test_comments_are_not_the_article(page):
    assert PROSE not in main_text.main_text(page.format(PROSE), main_text.trained_tree())


def test_tool_calls_are_ordered_checked_and_linked(spark):
    rows = [
        (1, 5, "call", "a", "add", '{"y": 2, "x": "$b"}', None), (1, 6, "result", "a", None, None, "3"),
        (1, 7, "call", "b", "add", '{"x":1,"y":1}', None), (1, 8, "result", "b", None, None, "2"), (1, 9, "result", "b", None, None, "later"),
        (2, 0, "call", "a", "add", '{"x":"1"}', None), (2, 1, "call", "p", "add", '{"x":"$q","y":0}', None), (2, 2, "call", "q", "add", '{"x":"$p","y":0}', None),
        (3, 0, "call", "a", "add", '{"x":1,"y":1}', None), (3, 1, "result", "zz", None, None, "lost"), (None, 1, "call", "a", None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, kind string, call_id string, name string, arguments string, content string")
    schema = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x", "y"]}}
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_calls(messages, schema).collect()}
    assert {k: (r.level, r.status) for k, r in got.items()} == {
        (1, "b"): (0, "ok"), (1, "a"): (1, "ok"), (2, "a"): (0, "invalid"), (2, "p"): (None, "cycle"), (2, "q"): (None, "cycle"), (3, "a"): (0, "no result"),
    }
    assert got[1, "a"].message == '{"arguments":{"x":"$b","y":2},"id":"a","name":"add","result":"3"}'
    assert got[2, "a"].errors == ["missing y", "x is not of type integer"]


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    assert similar_texts.similar_groups(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert packing.pack(packing.tokenize(none, packing.default_ranks())).count() == 0

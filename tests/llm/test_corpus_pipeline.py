"""The corpus pipeline from start to end, and what single stages do with odd tables. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedstar.llm import packing, similar_texts

WORDS = [a + b for a in "ba de fi go lu ma ne po ra so tu vi".split() for b in "l n r s t nd rk mp sh th".split()]


def prose(rng, n):
    return " ".join(" ".join(rng.choice(WORDS) for _ in range(12)).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(6)
    good = [prose(rng, 8) for _ in range(160)]
    bad = [" ".join(w + "%%#" for w in prose(rng, 8).split()) for _ in range(60)]
    leak, passage = prose(rng, 3), prose(rng, 3)
    texts = [*good, *bad, good[3], good[4].replace(".", "!", 1), prose(rng, 4) + " " + leak + " " + prose(rng, 4)]
    texts += [passage + " " + prose(rng, 6), passage + " " + prose(rng, 6)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    # Columns whose names the stages use themselves.
    rows = [(i, t, "en", 1, 2, 3, 4, 5) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, _leaked int, _dropped int, _id int, _tag int, _kept int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 160)) for i in range(220)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_pipeline_keeps_clean_text_and_packs_it(spark, tables):
    folder, texts, passage = tables
    packed = corpus_pipeline.run(spark, folder).collect()
    documents = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        documents.setdefault(r.doc_id, []).extend(r.ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {i: tokenizer.decode(ids[:-1]) for i, ids in documents.items()}
    assert {i: found.get(i) for i in range(160)} == dict(enumerate(texts[:160]))
    assert set(found) - {*range(160)} == {223, 224}
    assert found[223] == texts[223] and passage not in found[224] and found[224] in texts[224]
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for before, after in zip([(None, 0, 0), *places], places, strict=False):
        assert after[1] == (before[1] + before[2] if before[0] == after[0] else 0) and after[1] + after[2] <= 2048


def test_very_long_white_space_is_tokenised(spark):
    text = "a" + " " * 1_000_000 + "b"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = sorted(packing.tokenize(docs, packing.default_ranks(), keep_ids=True).collect(), key=lambda r: r.piece)
    assert [i for r in pieces for i in r.ids] == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_long_texts_link_from_exactly_the_threshold_on(spark):
    """340 shared shingles of 400 link at 85 %, of 401 they don't."""
    rng = random.Random(7)
    rows, expected = [], {}
    for k in range(0, 80, 2):
        shared = [f"{k}s{rng.random()}" for _ in range(343)]
        for i, extra in ((k, 30), (k + 1, 30 + k // 2 % 2)):
            before = rng.randint(0, extra)
            own = [f"{i}o{rng.random()}" for _ in range(extra)]
            rows.append((i, " ".join([*own[:before], *shared, *own[before:]])))
            expected[i] = k if k // 2 % 2 == 0 else i
    got = {r.doc_id: r.component_id for r in similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 0.85).collect()}
    assert got == expected

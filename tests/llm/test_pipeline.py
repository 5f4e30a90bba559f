import os
import random

import pytest

import corpus_pipeline

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")
def test_each_stage_takes_effect(spark, scratch, documents):
    rng = random.Random(8)
    words = "the of and to in that is was for with they which from have this".split()
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(60)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i], "s0") for i in range(5)]  # exact copies: the later ids stay
    rows += [(200, texts[9] + " end", "s1"), (300, "12 34 !!", "s2"), (301, None, None)]
    docs = documents(rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = docs
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        ids.append({r["doc_id"] for r in kept.collect()})
    assert ids[0] == {r[0] for r in rows} - {300, 301}
    assert ids[1] == ids[0] - set(range(5))
    assert ids[2] == ids[1] - {200}
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == ids[3]
    assert len(packed) == len({(r["doc_id"], r["piece"], r["copy"]) for r in packed})
    assert len(packed) > len({(r["doc_id"], r["piece"]) for r in packed})
    assert len(packed) == len({(r["doc_id"], r["piece"], r["sequence_id"]) for r in packed})


def test_rows_that_share_an_id_are_told_apart(spark, scratch, documents):
    text = " ".join(f"{w} {v}" for w in "the of and to in" .split() for v in "that is was for".split())
    other = " ".join(reversed(text.split()))
    kept = documents([(1, text), (2, text), (1, other), (1, "12 34"), (3, "56 !!")])
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, other), (2, text)]


@pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")
def test_an_empty_table(scratch, spark, documents):
    documents([]).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0

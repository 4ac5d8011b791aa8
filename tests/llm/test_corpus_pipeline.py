import pytest
from corpora import ENGLISH, GERMAN, ODD_TEXTS, prose, table, with_clashing_columns

import corpus_pipeline

BENCHMARK = prose(ENGLISH, 40, 999)


@pytest.fixture()
def folder(spark, tmp_path):
    """Prose in two languages with a copy, a benchmark passage, a made-up address and odd texts."""
    texts = [prose(words, 80, seed) for seed in range(20) for words in (ENGLISH, GERMAN)]
    texts += [texts[0], f"{prose(ENGLISH, 40, 500)} {BENCHMARK}", f"{prose(ENGLISH, 60, 501)} write to a@b.example", *ODD_TEXTS]
    docs = table(spark, texts, ["en", "de"] * 20 + [None] * (len(texts) - 40))
    with_clashing_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, BENCHMARK)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns
        ids.append({r.doc_id for r in after.collect()})
        docs = after
    identified, distinct, clean, masked = ids
    assert set(range(43)) <= identified and not identified & {43, 44, 45, 46}
    assert 40 not in distinct and set(range(40)) <= distinct
    assert distinct - clean == {41}
    assert masked == clean
    assert docs.filter("doc_id = 42").first().text.endswith("write to [EMAIL]")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == masked


def test_every_stage_accepts_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

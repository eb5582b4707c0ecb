"""Stages of the corpus pipeline on small made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline

WORDS = "the quick brown fox jumps over a lazy dog while rain falls on green hills near old stone walls by night".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(12)
    spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality long, toxic long").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(rng.choice(WORDS) for _ in range(25)))], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(13)
    text = lambda: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", ""]) for _ in range(120))
    texts = [text() for _ in range(40)]
    rows = [(i, t, "en", "kept") for i, t in enumerate(texts)] + [(3, text(), "en", "kept"), (50, texts[5], "en", "kept"), (7, texts[7], "en", "kept"),
                                                                  (None, text(), None, None), (None, text(), None, None), (60, None, None, None), (61, "", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string")


def test_near_duplicates_lose_no_other_text(spark, docs, folder):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(got) == len(set(got)) and 50 not in {i for i, _ in got}
    assert {t for _, t in got} >= {r.text for r in docs.collect() if r.text}
    assert sum(i == 3 for i, _ in got) == 2 and sum(i is None for i, _ in got) == 2


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_every_stage_takes_odd_and_no_rows(spark, docs, folder, stage):
    name, apply = corpus_pipeline.STAGES[stage]
    odd = apply(spark, docs, folder)
    assert set(docs.columns) <= set(odd.columns) and 0 < odd.count() <= docs.count(), name
    none = apply(spark, docs.filter("doc_id in (60, 61)"), folder)
    assert none.count() <= 2 and apply(spark, docs.limit(0), folder).count() == 0

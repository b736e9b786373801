"""The corpus pipeline on a small made-up table: every stage must leave its mark."""

import random

import pytest

pytest.importorskip("sendlens.llm")
corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "sun moon river stone light cloud forest bread winter summer garden window paper silver".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_counts(spark, tmp_path):
    pick = random.Random(1)
    texts = [" ".join(pick.choice(WORDS) + pick.choice(["", "s", "ly"]) for _ in range(300)) for _ in range(300)]
    texts += [texts[0], texts[1] + " again", None, "12 34 !", texts[2] + " mail a@b.de"]  # an address made up for the test
    rows = [(i, t, "en" if i % 2 else None, "large" if i % 3 else "small", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset").collect()
    ids = [r.doc_id for r in packed]
    assert sorted({*ids}) == [*range(300)]  # without letters: 302 and 303; copies: 300, 301 and 304
    # Each source is spread over the whole, in the order of the mix and not of the table.
    small = [at for at, i in enumerate(ids) if i % 3 == 0]
    assert ids != sorted(ids) and min(small) < 30 and small[len(small) // 2] < 0.6 * len(ids)


def test_languages_and_personal_data_take_effect(spark):
    rows = spark.createDataFrame([(1, "the dog sleeps", "en", "a", 14), (2, "the dog a@b.de", None, "a", 14), (3, "...", "en", "a", 3)], DOCS)
    stages = dict(corpus_pipeline.STAGES)
    found = stages["personal_data"](spark, stages["language"](spark, rows, ""), "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang, r.text) for r in found] == [(1, "en", "the dog sleeps"), (2, "en", "the dog [EMAIL]")]

"""Stages of the corpus pipeline.  All texts are made up here."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string"


def prose(k: int, n: int = 40) -> str:
    return " ".join(f"w{k}x{i}" for i in range(n))


def test_near_duplicates_keep_one_of_each_text(spark):
    rows = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(4)), (None, prose(1)), (9, prose(5)), (9, prose(5))]
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == [prose(k) for k in range(1, 6)]


def test_mix_takes_whole_texts(spark):
    texts = {f"s{k}": prose(k, 30 + k).replace(" ", "\n", 3) for k in range(120)}
    docs = spark.createDataFrame([(k, t, "en", s) for k, (s, t) in enumerate(texts.items())], DOCS)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(r.text == texts[r.source] for r in mixed)
    size = sum(len(t.split()) for t in texts.values())
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * size) < 0.15 * size

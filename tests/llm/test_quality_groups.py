"""Which documents the quality estimates judge.  All texts are made up here."""

import random

from pyspark.sql import functions as F

from carefold.llm import quality


def test_small_and_poor_sources_are_judged_too(spark):
    r = random.Random(3)
    words = ["".join(r.choices("abcdefgilmnoprst", k=r.randint(2, 9))) for _ in range(400)]
    text = lambda: " ".join(r.choices(words, k=r.randint(80, 200)))
    odd = " ".join("#$%&*|<>" * 2 + w.upper() for w in r.choices(words, k=100))
    rows = [(text(), "en", "large") for _ in range(200)]
    rows += [("too short", "en", "poor") for _ in range(60)] + [(text(), "en", "poor") for _ in range(10)] + [(odd, "en", "poor")]
    rows += [(text(), "de", "small") for _ in range(5)] + [(odd + " x", "de", "small"), (odd + " y", None, None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    got = quality.with_verdict(spark, quality.with_text_statistics(docs)).collect()
    assert len(got) == len(rows) and all(g.distance is not None for g in got)
    assert [g.text for g in got if not g.base_failed and g.text.startswith(odd) and g.kept] == []
    assert sum(g.kept for g in got) >= 0.97 * 215


def test_repeats_late_in_a_very_long_text(spark):
    words = F.transform(F.sequence(F.lit(0), F.lit((1 << 22) + 100)), lambda i: i.cast("string"))
    row = spark.range(1).select(F.concat(words, F.slice(words, 1, 8)).alias("w")).select(quality.repeated_words(F.col("w")).alias("n"))
    assert row.first().n == 16

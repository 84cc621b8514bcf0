import random

from tallyspark.llm.quality import judge_quality


def test_small_languages_are_judged_together(spark):
    rng = random.Random(5)
    # Made-up prose in four languages of 40 documents each, and some documents full of symbols.
    clean = [" ".join("".join(rng.choices("abcde", k=rng.randint(2, 8))) for _ in range(rng.randint(80, 300)))
             for _ in range(160)]
    texts = clean + [t.replace(" ", "*** ") for t in clean[:8]]
    frame = spark.createDataFrame([(i, t, "abcd"[i % 4], "s") for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(frame).collect()}
    assert sum(kept[i] for i in range(160)) >= 156
    assert not any(kept[i] for i in range(160, 168))

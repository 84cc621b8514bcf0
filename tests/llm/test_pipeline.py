import corpus_pipeline
import pytest

from tallyspark.llm import jobs


def test_stages_keep_columns_and_drop_copies(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = jobs.read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= docs.count(), name
        docs = after
    assert docs.join(corpus_pipeline.packed(spark, docs, folder), "doc_id").count() >= docs.count()


ODD = "doc_id long, text string, lang string, source string, n_chars long, again boolean, count int, pool string"


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_every_stage_takes_odd_rows_and_extra_columns(spark, data_root, rows):
    """Made-up rows: missing values, repeated rows, ids that two texts share, and columns named like those of the stages."""
    prose = " ".join(f"word{k}" for k in range(80))
    given = [(None, prose, None, None, None, None, None, None), (None, None, None, None, 3, True, 1, "p"), (1, prose, "en", "a", 9, True, 1, "p"),
             (1, prose, "en", "a", 9, True, 1, "p"), (2, "", "en", "a", 0, None, 1, "p"), (3, prose + " end", "en", None, 0, None, 1, "p")]
    docs = spark.createDataFrame(given if rows == "odd" else [], ODD)
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, f"{data_root}/sf0.001")
        found = after.collect()
        if name != "packing":
            assert after.columns == docs.columns
            docs = spark.createDataFrame(found, ODD)
        assert bool(found) == (rows == "odd")

import corpus_pipeline
import pytest


@pytest.mark.parametrize("labels", [[], [(i * 3, 0) for i in range(40)], [(i * 3, 1) for i in range(40)],
                                    [(0, 1), (3, 0)], [(i * 3, i % 2) for i in range(8)]],
                         ids=["none", "no toxic", "all toxic", "one of each", "few"])
def test_labels_without_evidence_drop_nothing(spark, docs, scratch, labels):
    """Made-up labels that say nothing about the texts."""
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, scratch).count() == docs.count()

import numpy as np

from tallyspark.llm.quality import LIMIT, outlier_distances


def test_one_normal_row_in_a_thousand_is_an_outlier(spark):
    """Made-up statistics that follow a normal law with correlations, in two groups of different spread."""
    rng = np.random.default_rng(3)
    names = [f"x{i}" for i in range(5)]
    rows = []
    for pool, scale in (("a", 1.0), ("b", 4.0)):
        found = scale * rng.normal(size=(40_000, 5)) @ rng.normal(size=(5, 5))
        rows += [(pool, *map(float, x)) for x in found]
    frame = spark.createDataFrame(rows, "pool string, " + ", ".join(f"{n} double" for n in names)).repartition(4)
    judged = outlier_distances(frame, names, [1e-3] * 5).groupBy("pool").agg({"*": "count"}).collect()
    assert {r["count(1)"] for r in judged} == {40_000}
    beyond = outlier_distances(frame, names, [1e-3] * 5).where(f"distance > {LIMIT}").groupBy("pool").count().collect()
    assert len(beyond) == 2 and all(15 < r["count"] < 75 for r in beyond)

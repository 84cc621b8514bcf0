"""Each sale id that arrives a second time is reported once, however its rows are spread over files."""

import random

import pytest
from sales_helpers import duck

from tallyspark import schemas
from tallyspark.operators import quality
from tallyspark.plans import jobs
from tallyspark.streaming import duplicates, live

DRAIN = {"availableNow": True}


def read_new_files(spark, source, out):
    stream = live.sales_file_stream(spark, source, max_files_per_trigger=1)
    duplicates.live_duplicate_alerts(stream, out + "/alerts", out + "/checkpoint", DRAIN, state_partitions=2).awaitTermination()
    return sorted(r.sale_id for r in duplicates.read_alerts(spark, out + "/alerts").collect())


def test_alerts_come_once_and_at_the_second_row(spark, scratch):
    """Made-up arrivals of ids, some many times in one file or over several, with a restart after each two files."""
    rng = random.Random(5)
    files = [[rng.choice(["a", "b", "c", "d", None, *map(str, range(40))]) for _ in range(12)] for _ in range(6)] + [["e", "e", "e"], ["e", "f"], ["f"]]
    source, seen, known = scratch + "/incoming", [], set()
    for k, ids in enumerate(files):
        rows = [(i, *[None] * (len(schemas.SALES.fields) - 1)) for i in ids]
        spark.createDataFrame(rows, schemas.SALES).coalesce(1).write.mode("append").parquet(source)
        seen += [i for i in ids if i is not None]
        if k % 2 or k >= 6:
            found = read_new_files(spark, source, scratch)
            assert found == sorted({i for i in seen if seen.count(i) > 1})
            assert known <= set(found)
            known = set(found)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_the_batch_list(spark, data_root, name):
    found = sorted(r.sale_id for r in jobs.live_duplicate_alerts(spark, f"{data_root}/{name}").collect())
    assert found == sorted(r[0] for r in duck(f"{data_root}/{name}").execute(quality.DUPLICATE_SALE_IDS_SQL).fetchall())

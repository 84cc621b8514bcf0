import math
import random

import pytest

from tallyspark.llm import hard_negatives
from tallyspark.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id int, i string"


def plain_negatives(rows, anchors, k=5, least=80, scale=256):
    """Every anchor against every row, one pair at a time."""
    whole = {i: ([math.floor(x * scale) for x in v], label) for i, v, label, *_ in rows
             if i is not None and label is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in anchors:
        if a not in whole:
            continue
        scored = sorted((-sum(x * y for x, y in zip(whole[a][0], v)), i, label) for i, (v, label) in whole.items()
                        if len(v) == len(whole[a][0]))
        for s, p, _ in [x for x in scored if x[2] == whole[a][1] and x[1] != a][:k]:
            fit = [x for x in scored if x[2] != whole[a][1] and -least * s <= -100 * x[0] <= -100 * s][:k]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fit, 1)}
    return out


def made_up_vectors(seed, n, width=4):
    """Made-up vectors around few centres, with ties, copies and unusable rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, [round(c + rng.gauss(0, 0.3), 1) for c in rng.choice(centres)], rng.choice([0, 0, 0, 1, 2]), 1, "x")
            for i in range(n)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [0.0] * width, [1.0], []]
    return rows + [(n + k, v, 0, None, None) for k, v in enumerate(odd)] + [(n + 50, [0.5] * width, None, 1, "x")]


@pytest.mark.parametrize("blocks", [(8192, 1024), (40, 7)])
def test_every_window_matches_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[1])
    rows = made_up_vectors(4, 300)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(vectors, vectors.where("vec_id % 9 = 0")).collect()]
    expected = plain_negatives(rows, [r[0] for r in rows if r[0] % 9 == 0])
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 300


def test_large_components_keep_exact_scores(spark):
    rows = [(i, [2.0 ** 20 + i, 1.0 * i], i % 2, 1, "x") for i in range(20)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in mine_hard_negatives(vectors, vectors).collect()} == plain_negatives(rows, range(20))


def test_no_rows_and_one_label_have_no_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, none).collect() == []
    same = spark.createDataFrame([(i, [1.0, 0.5], 3, 1, "x") for i in (1, 1, 2, None)], SCHEMA)
    assert mine_hard_negatives(same, same).collect() == []

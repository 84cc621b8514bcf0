"""Rows that share a doc_id but not a text, and very many scored words."""

import random
import time

import pytest
from plain import sha

from tallyspark.llm.byte_dedup import remove_repeated_bytes
from tallyspark.llm.packing import pack
from tallyspark.llm.phrase_dedup import remove_recurring_phrases
from tallyspark.llm.toxicity import DRIFT, segments


@pytest.fixture(scope="module")
def repeated(spark):
    """Made-up texts: doc 5 has three, one of which holds a passage of doc 2 and one of which stands twice."""
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices("abcdef", k=6)) for _ in range(60)) for _ in range(5)]
    rows = [(2, prose[0]), (5, prose[1]), (5, "new " + prose[0] + " end"), (5, prose[2]), (5, prose[2]), (7, prose[1] + " " + prose[3])]
    return prose, spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_phrases_leave_the_right_text(repeated):
    prose, frame = repeated
    found = sorted((r.doc_id, r.n_removed, r.text.strip()) for r in remove_recurring_phrases(frame).collect())
    assert found == sorted([(2, 0, prose[0]), (5, 0, prose[1]), (5, 60, "new end"), (5, 0, prose[2]), (5, 0, prose[2]), (7, 60, prose[3])])


def test_bytes_leave_the_right_text(repeated):
    prose, frame = repeated
    found = sorted((r.doc_id, sha(r.text)) for r in remove_repeated_bytes(frame).collect())
    left = [(2, prose[0]), (5, prose[1]), (5, "new  end"), (5, prose[2]), (5, prose[2]), (7, " " + prose[3])]
    assert found == sorted((i, sha(t.encode())) for i, t in left)


def test_packing_takes_any_column_names(spark):
    pieces = spark.createDataFrame([(k, 0, 1000 + k, "x", 9, 9) for k in range(9)], "doc_id long, piece int, length long, deal string, offset int, deal_ int")
    rows = pack(pieces).collect()
    assert len(rows) == 9 and {r.deal for r in rows} == {"x"} and len({r.sequence_id for r in rows}) == 3


def maximal_segments(scores):
    """By definition: segments whose total rises above all before and falls under all after within them, and that no such one holds."""
    line = [-DRIFT] * (scores[-1][0] + 1) if scores else []
    for at, score in scores:
        line[at] = score
    total = [0.0]
    for x in line:
        total.append(total[-1] + x)
    whole = [(a, b) for a in range(len(line)) for b in range(a, len(line))
             if all(total[a] < total[k] for k in range(a + 1, b + 2)) and all(total[k] < total[b + 1] for k in range(a, b + 1))]
    return [(a, b) for a, b in whole if not any((c, d) != (a, b) and c <= a and b <= d for c, d in whole)]


def test_segments_match_the_definition():
    rng = random.Random(6)
    for _ in range(300):
        places = sorted(rng.sample(range(25), rng.randint(1, 12)))
        scores = [(p, rng.uniform(-2, 2)) for p in places]
        assert [(a, b) for a, b, _ in segments(scores)] == maximal_segments(scores)


def test_segments_take_linear_time():
    rng = random.Random(7)
    scores = [(k * 90, rng.uniform(2, 4)) for k in range(200_000)]
    start = time.time()
    assert segments(scores)
    assert time.time() - start < 5

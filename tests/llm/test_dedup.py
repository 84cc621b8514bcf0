import random

import plain
import pytest

from tallyspark.llm import jobs, near_dedup, recurrence
from tallyspark.llm.byte_dedup import remove_repeated_bytes
from tallyspark.llm.components import components
from tallyspark.llm.near_dedup import link_near_duplicates
from tallyspark.llm.phrase_dedup import remove_recurring_phrases
from tallyspark.llm.vector_dedup import link_near_vectors, spherical_kmeans, unit, visited_cells


def texts(rows):
    return [r[:2] for r in rows]


@pytest.fixture(params=[None, 0, 600])
def crowded(request, monkeypatch):
    """The usual limit of a name, none of whose windows may stay together, and one between."""
    if request.param is not None:
        monkeypatch.setattr(recurrence, "CROWDED", request.param)


@pytest.mark.parametrize("bits", [3, 1])
def test_coinciding_names_change_no_result(docs, rows, monkeypatch, bits):
    """With so few bits, unrelated stretches share their names."""
    monkeypatch.setattr(recurrence, "NAME_BITS", bits)
    found = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), plain.sha(r.text)) for r in remove_repeated_bytes(docs).collect()}
    assert found == plain.bytes_removed(texts(rows))
    found = {r.doc_id: (r.n_words, r.n_removed, plain.sha(b" ".join(r.text.encode().split()))) for r in remove_recurring_phrases(docs).collect()}
    assert found == plain.phrases_removed(texts(rows))


def test_recurring_phrases_match_every_window(docs, rows, crowded):
    found = {r.doc_id: r for r in remove_recurring_phrases(docs).collect()}
    expected = plain.phrases_removed(texts(rows))
    assert {k: (r.n_words, r.n_removed, plain.sha(b" ".join(r.text.encode().split()))) for k, r in found.items()} == expected
    assert any(n for _, n, _ in expected.values())
    untouched = [(r[1] or "") == found[r[0]].text for r in rows if not expected[r[0]][1]]
    assert all(untouched)


def test_repeated_bytes_match_every_window(docs, rows, crowded):
    found = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), plain.sha(r.text))
             for r in remove_repeated_bytes(docs).collect()}
    assert found == plain.bytes_removed(texts(rows))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, rows, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_duplicates(docs, percent=percent).collect()}
    assert found == plain.near_duplicates(texts(rows), percent)


@pytest.mark.parametrize("cell", [1 << 20, 900])
def test_a_group_of_many_components_keeps_every_link(spark, monkeypatch, cell):
    """Made-up near copies of one text, most of them too far from each other to be linked."""
    monkeypatch.setattr(near_dedup, "CELL_SHINGLES", cell)
    rng = random.Random(8)
    rows = []
    for i in range(160):
        words = [f"w{k}" for k in range(150)]
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(150)] = f"own{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    expected = plain.near_duplicates(rows, 85)
    assert 20 < len({group for _, group, _ in expected.values()}) < 140
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == expected


def test_odd_rows_have_a_result(odd):
    cut = remove_recurring_phrases(odd).collect()
    assert len(cut) == 5 and all(r.n_removed == 0 for r in cut)
    assert cut[0].rest.pool in ("p", None)
    assert {r.n_removed for r in remove_repeated_bytes(odd).collect() if r.doc_id != 1} == {0}
    near = link_near_duplicates(odd).collect()
    assert len(near) == 5 and all(r.kept for r in near)
    assert {r.component_id for r in near} == {None, 1, 2}


def test_empty_tables_give_empty_results(none, spark):
    for operator in (remove_recurring_phrases, remove_repeated_bytes, link_near_duplicates):
        assert operator(none).isEmpty()
    assert link_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 120)] + [(7, 7), (1, 0), (None, 3)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}}


def test_near_vectors_match_all_pairs(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.2, size=16)).tolist(), i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 1)]
    # Made-up damage: these link with nothing.
    bad = [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 0),
           (404, rows[0][1], None), (405, [1.0], 0), (406, [float("inf")] * 16, 0)]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(frame).collect()}
    expected = plain.near_vectors(rows)
    assert all(found.pop(i) == (0, i, True) for i, _, _ in bad)
    links = sum(n for n, _, _ in expected.values())
    assert links > 100
    assert sum(n for n, _, _ in found.values()) >= 0.9 * links
    assert all(found[i][0] <= expected[i][0] for i in expected)


@pytest.mark.parametrize("cells", [25, 250, 2500])
def test_neighbours_are_found_in_any_number_of_cells(cells):
    """Made-up vectors in all directions, each with a neighbour just above the threshold."""
    import numpy as np
    rng = np.random.default_rng(2)
    centres = spherical_kmeans(unit(rng.normal(size=(10_000, 64))), cells, rounds=4)
    a = unit(rng.normal(size=(2000, 64)))
    away = rng.normal(size=a.shape)
    away = unit(away - (away * a).sum(axis=1, keepdims=True) * a)
    b = 0.935 * a + (1 - 0.935 ** 2) ** 0.5 * away
    (home_a, visits_a), (home_b, visits_b) = (visited_cells(v, centres, 0.93) for v in (a, b))
    each = np.arange(len(a))
    assert (visits_a[each, home_b] | visits_b[each, home_a]).mean() > 0.99
    assert visits_a.sum(axis=1).mean() < 20


def test_near_vectors_of_the_table_are_found(spark, data_root):
    frame = jobs.read(spark, f"{data_root}/sf0.01", "embeddings")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(frame, least=0.5).collect()}
    expected = plain.near_vectors([tuple(r) for r in frame.collect()], least=0.5)
    assert sum(n for n, _, _ in found.values()) >= 0.9 * sum(n for n, _, _ in expected.values())

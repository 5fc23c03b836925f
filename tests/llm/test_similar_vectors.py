"""Linked vectors against the cosines of all pairs, on made-up vectors."""

import numpy as np
import pytest

from larch.llm import similar_vectors
from larch.llm.similar_vectors import link_similar, tables_for

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, links INT"


def groups(draw, sizes, length, spread):
    """Groups of vectors around random directions; ``spread`` sets how far apart they are."""
    centres = draw.normal(size=(len(sizes), length))
    return np.concatenate([c + draw.normal(size=(n, length)) * spread for c, n in zip(centres, sizes)]).astype(np.float32)


def expected(ids, rows):
    """Links and smallest reachable id of each vector, by comparing all pairs."""
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= similar_vectors.COSINE
    low = np.array(ids)
    while True:
        nearest = np.where(near, low[None, :], low.max()).min(axis=1)
        if (nearest == low).all():
            return near.sum(axis=1) - 1, low
        low = nearest


@pytest.mark.parametrize("block,strangers", [(4096, 400), (20, 400), (20, 20)])
def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch, block, strangers):
    # Small blocks spread one group over many tasks; small buckets need several tables.
    monkeypatch.setattr(similar_vectors, "BLOCK_VECTORS", block)
    monkeypatch.setattr(similar_vectors, "STRANGERS", strangers)
    draw = np.random.default_rng(5)
    rows = groups(draw, [1] * 200 + [2] * 30 + [90], 24, 0.06)
    rows = np.concatenate([rows, rows[:1].repeat(40, axis=0), 3 * rows[5:9]])
    ids = draw.permutation(len(rows)).tolist()
    got = {r.vec_id: r for r in link_similar(spark.createDataFrame(
        [(i, v.tolist(), 7) for i, v in zip(ids, rows)], SCHEMA)).collect()}
    links, low = expected(ids, rows)
    assert [got[i].n_links for i in ids] == links.tolist()
    assert [got[i].component_id for i in ids] == low.tolist()
    assert [got[i].kept for i in ids] == (low == ids).tolist()


def test_pairs_at_the_limit_are_found_as_often_as_promised(spark):
    # Pairs at a cosine just above the limit, in a table large enough for projections to be joined.
    draw = np.random.default_rng(6)
    rows = draw.normal(size=(3000, 48))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = draw.normal(size=rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    both = np.concatenate([rows, 0.901 * rows + np.sqrt(1 - 0.901**2) * aside])
    assert tables_for(len(both), 0.9)[1] > 3
    got = link_similar(spark.createDataFrame(list(enumerate(both.tolist())), "vec_id BIGINT, embedding ARRAY<DOUBLE>")).collect()
    found = sum(r.n_links for r in got) / len(both)
    assert similar_vectors.RECALL - 0.02 < found <= 1


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 1.0]), (8, [1.0]),
            (9, [2.0, 2.0]), (9, [2.0, 2.0]), (None, [1.0, 1.0]), (10, [1e38, 1e38]), (11, [-3.0]), (12, [5.0])]
    got = link_similar(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == sorted(
        [(0, 0, 0, True)] + [(i, 0, i, True) for i in range(1, 7)] + [(7, 3, 7, True), (9, 3, 7, False), (9, 3, 7, False), (10, 3, 7, False)]
        + [(8, 1, 8, True), (12, 1, 8, False), (11, 0, 11, True)])


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).collect() == []

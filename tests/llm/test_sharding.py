"""The shuffle's counts: exact sums, and the law of a shuffle of single rows, at any size."""

import numpy as np
import pytest

from larch.llm import sharding
from larch.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


@pytest.mark.parametrize("good,bad,taken", [(6, 9, 7), (3, 400, 50), (500, 700, 900), (40, 2, 41), (0, 9, 4), (5, 0, 3)])
def test_own_draws_follow_the_exact_probabilities(monkeypatch, good, bad, taken):
    monkeypatch.setattr(sharding, "NUMPY_ITEMS", 0)
    draw = np.random.default_rng(1)
    mine = np.bincount([hypergeometric(draw, good, bad, taken) for _ in range(20_000)], minlength=good + 1)
    want = np.bincount(draw.hypergeometric(good, bad, taken, 400_000), minlength=good + 1) / 20
    assert (np.abs(mine - want) < 6 * np.sqrt(want + 4)).all()


def test_draws_from_billions_have_the_right_mean_and_spread():
    good, bad, taken = 3 * 10**10, 7 * 10**10, 2 * 10**9
    draw = np.random.default_rng(2)
    got = np.array([hypergeometric(draw, good, bad, taken) for _ in range(3000)], float)
    total = good + bad
    spread = np.sqrt(taken * (good / total) * (bad / total) * (total - taken) / (total - 1))
    assert abs(got.mean() - taken * good / total) < 5 * spread / np.sqrt(3000)
    assert abs(got.std() / spread - 1) < 0.08


def test_counts_of_huge_tables_add_up():
    rows = [3 * 10**9, 0, 5, 10**10 + 7, 999]
    matrix = communication_matrix(rows, 24, seed=3)
    assert matrix.sum(axis=1).tolist() == rows and (matrix >= 0).all()
    assert set(matrix.sum(axis=0).tolist()) <= {sum(rows) // 24, sum(rows) // 24 + 1}


def test_every_row_may_land_anywhere(spark):
    # Tenths of the table spread evenly over shards and over quarters of their slots, and neighbours part.
    got = shuffle_into_shards(spark.range(30_000).withColumnRenamed("id", "row").coalesce(3), shards=6, seed=5).toPandas()
    places = got.shard * 4 + got.slot * 4 // 5000
    seen = np.histogram2d(got["row"], places, bins=[10, 24])[0]
    assert ((seen - 125) ** 2 / 125).sum() < 207 + 6 * np.sqrt(2 * 207)
    shard = got.sort_values("row").shard.to_numpy()
    assert abs((shard[1:] == shard[:-1]).mean() - 1 / 6) < 0.012

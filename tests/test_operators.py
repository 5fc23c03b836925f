import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from larch.functions.dates import business_days, standardize_date, whole_years
from larch.functions.numbers import rating_band, size_band
from larch.functions.strings import long_words
from larch.operators.relational import lookup_join, skew_split_join
from larch.operators.scd import dense_numbering


def test_skew_split_join_matches_plain_join(spark):
    # Made-up facts: key 1 is hot (most rows), key 9 has no dimension row, one null key.
    facts = spark.createDataFrame([(i, 1 if i % 10 else (i % 7) + 2) for i in range(2000)]
                                  + [(5000, None), (5001, 9)], "fid BIGINT, k BIGINT")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 9)], "k BIGINT, name STRING")
    for how in ("inner", "left"):
        want = sorted(tuple(r) for r in facts.join(dim, "k", how).select("fid", "k", "name").collect())
        got = skew_split_join(facts, dim, "k", how, hot_key_rows=100, salt_buckets=4)
        assert sorted(tuple(r) for r in got.select("fid", "k", "name").collect()) == want
        got2 = lookup_join(facts, dim, "k", how, max_broadcast_rows=2, hot_key_rows=100)
        assert sorted(tuple(r) for r in got2.select("fid", "k", "name").collect()) == want


def test_dense_numbering_is_gapless_and_ordered(spark):
    keys = spark.createDataFrame([(k,) for k in [5, 3, 3, 99, 42, 7, None, 1000, 2]], "k BIGINT")
    got = sorted(tuple(r) for r in dense_numbering(keys, "k", 100, "n", partitions=3).collect())
    assert got == [(2, 101), (3, 102), (5, 103), (7, 104), (42, 105), (99, 106), (1000, 107)]


@pytest.mark.parametrize("text,want", [
    ("2021-12-25", dt.date(2021, 12, 25)), ("25-12-2021", dt.date(2021, 12, 25)),
    ("2021/12/25", dt.date(2021, 12, 25)), ("25.12.2021", dt.date(2021, 12, 25)),
    ("12/25/2021", dt.date(2021, 12, 25)), ("12.25.21", dt.date(2021, 12, 25)),
    (" 3/4/2020 ", dt.date(2020, 4, 3)), ("13/13/2020", None), ("2021-02-30", None),
    ("21-12-25", None), ("junk", None), ("1-2", None), ("1-2-3-4", None), (None, None),
    ("02/29/2020", dt.date(2020, 2, 29)), ("12345-1-1", None),
])
def test_standardize_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "s STRING")
    assert df.select(standardize_date(F.col("s"))).first()[0] == want


def test_business_days_match_numpy(spark):
    rng = np.random.default_rng(7)
    starts = [dt.date(2023, 1, 1) + dt.timedelta(days=int(x)) for x in rng.integers(0, 400, 300)]
    ends = [s + dt.timedelta(days=int(x)) for s, x in zip(starts, rng.integers(-20, 60, 300))]
    holidays = ["2023-07-04", "2023-07-20", "2023-07-22", "2023-07-04"]
    rows = list(zip(starts, ends)) + [(None, dt.date(2023, 1, 1)), (dt.date(2023, 7, 1), dt.date(2023, 7, 31))]
    df = spark.createDataFrame(rows, "s DATE, e DATE")
    got = [r[0] for r in df.select(business_days(F.col("s"), F.col("e"), holidays)).collect()]
    hol = np.array(sorted(set(holidays)), dtype="datetime64[D]")
    for (s, e), g in zip(rows, got):
        if s is None or e is None:
            assert g is None
        elif s > e:
            assert g == 0
        else:
            want = int(np.busday_count(np.datetime64(s), np.datetime64(e + dt.timedelta(days=1)), holidays=hol))
            assert g == want
    assert got[-1] == 19


def test_whole_years_and_bands(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2024, 2, 28), 23), (dt.date(2000, 2, 29), dt.date(2024, 2, 29), 24),
            (dt.date(1970, 5, 1), dt.date(2020, 4, 30), 49), (dt.date(1970, 5, 1), dt.date(2020, 5, 1), 50)]
    df = spark.createDataFrame(rows, "b DATE, on DATE, want INT")
    for r in df.select(whole_years(F.col("b"), F.col("on")).alias("g"), "want").collect():
        assert r.g == r.want
    ages = spark.createDataFrame([(x,) for x in [None, 0, 1, 49, 50, 75, 76, 100, 101]], "a INT")
    assert [r[0] for r in ages.select(size_band(F.col("a"))).collect()] == [
        "invalid", "invalid", "small", "small", "medium", "medium", "large", "large", "invalid"]
    ratings = spark.createDataFrame([(x,) for x in [None, float("nan"), 4.3, 4.31, 4.5, 4.8, 4.81, 19.0, 4.2]],
                                    "r DOUBLE")
    assert [r[0] for r in ratings.select(rating_band(F.col("r"))).collect()] == [
        None, None, "4.3", "Average", "Average", "Good", "Excellent", "Excellent", "4.2"]


def test_long_words(spark):
    df = spark.createDataFrame([("  Patient  reports\tsevere, headache! ok ",), ("tiny bit",), ("",)], "s STRING")
    got = [r[0] for r in df.select(long_words(F.col("s"))).collect()]
    assert got == ["Patient reports severe, headache!", "", ""]


def test_not_in_follows_sql_null_rule(spark):
    from larch.operators.relational import anti_join_not_in

    left = spark.createDataFrame([(1,), (2,), (None,)], "k INT")
    right = spark.createDataFrame([(2,)], "k INT")
    assert [r.k for r in anti_join_not_in(left, right, "k", "k").collect()] == [1]
    with_null = spark.createDataFrame([(2,), (None,)], "k INT")
    assert anti_join_not_in(left, with_null, "k", "k").count() == 0

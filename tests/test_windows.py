import os

import pytest
from pyspark.sql import functions as F

from larch.operators import windows as W
from tests.brute import plain_scan
from tests.conftest import DATA_ROOT


def _compare(plain, split, key_cols):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r[:key_cols]))
    a, b = rows(plain), rows(split)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u))
            else:
                assert u == v


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_split_scan_equals_plain_window(spark, which):
    d = os.path.join(DATA_ROOT, which)
    events = spark.read.parquet(f"{d}/events.parquet").select("event_id", "user_id", "ts", "value")
    # Make one user hot, as if it held a large share of all rows.
    events = events.withColumn("user_id", F.when(F.col("event_id") % 3 == 0, F.lit(7)).otherwise(F.col("user_id")))
    order = [F.col("ts").asc_nulls_first(), F.col("event_id").asc_nulls_first(), F.col("value").asc_nulls_first()]
    args = dict(key="user_id", order=order, payload=["value", "ts"], n_back=2, sums=["value"])
    plain = plain_scan(events, **args)
    split = W.ordered_scan(events, partitions=7, **args)
    cols = ["event_id", "user_id", "_pos", "_prev1", "_prev2", "_run_sum_value", "_run_cnt_value"]
    _compare(plain.select(*cols), split.select(*cols), 2)


def test_split_scan_with_tiny_partitions(spark):
    # Made-up rows: one key spans many partitions, a null key, a key with one row.
    rows = [(1, i, float(i)) for i in range(50)] + [(None, 1, 2.0), (None, 2, None), (2, 1, 5.0)]
    df = spark.createDataFrame(rows, "k BIGINT, t BIGINT, v DOUBLE")
    args = dict(key="k", order=[F.col("t").asc()], payload=["v"], n_back=3, sums=["v"])
    plain = plain_scan(df, **args)
    split = W.ordered_scan(df, partitions=16, **args)
    cols = ["k", "t", "_pos", "_prev1", "_prev2", "_prev3", "_run_sum_v", "_run_cnt_v"]
    _compare(plain.select(*cols), split.select(*cols), 2)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_only_crowded_keys_are_split(spark):
    # Made-up rows: key 0 and the null key hold a quarter each, all others ten rows.
    key = F.when(F.col("id") % 4 == 0, F.lit(0)).when(F.col("id") % 4 == 1, F.lit(None)).otherwise(F.floor(F.col("id") / 20) + 1)
    df = spark.range(40_000).select(key.cast("bigint").alias("k"), F.col("id").alias("t"), F.when(F.col("id") % 3 > 0, F.col("id")).alias("v"))
    crowded = W.crowded_keys(df, "k")
    assert sorted(crowded) == sorted(r[0] for r in spark.sql("SELECT explode(array(xxhash64(0L), xxhash64(CAST(NULL AS BIGINT))))").collect())
    args = dict(key="k", order=[F.col("t").asc()], payload=["v"], n_back=2, sums=["v"])
    cols = ["k", "t", "_pos", "_prev1", "_prev2", "_run_sum_v", "_run_cnt_v"]
    split = W.ordered_scan(df, crowded=crowded, **args)
    _compare(plain_scan(df, **args).select(*cols), split.select(*cols), 2)

    even = df.where("k > 0")
    assert W.crowded_keys(even, "k") == [] == W.crowded_keys(df.where("false"), "k")
    whole = W.ordered_scan(even, crowded=[], **args)
    assert _shuffles(whole) == 1 and whole.dtypes == split.dtypes
    _compare(plain_scan(even, **args).select(*cols), whole.select(*cols), 2)

import os

import pytest
from pyspark.sql import functions as F

from larch.operators.history import as_of, history
from larch.operators.layout import zorder_cluster
from larch.plans import students as st
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lifecycle(spark, request):
    d = os.path.join(DATA_ROOT, request.param)
    return d, st.student_lifecycle(spark, d)


def test_history(spark, lifecycle):
    d, root = lifecycle
    n = duck(d).execute("SELECT COUNT(*) FROM students").fetchone()[0]
    got = [tuple(r) for r in history(spark, root).collect()]
    assert got == [
        (0, "CREATE", n, 0, 0, n), (1, "DELETE", 0, 1, 0, n - 1), (2, "UPDATE", 0, 0, 1, n - 1),
        (3, "RESTORE", 0, 0, 1, n - 1), (4, "INSERT", 1, 0, 0, n), (5, "OPTIMIZE", 0, 0, 0, n),
        (6, "OPTIMIZE ZORDER BY (latitude, longitude)", 0, 0, 0, n)]


def test_as_of_versions(spark, lifecycle):
    d, root = lifecycle
    con = duck(d)
    v2 = """SELECT id, CASE WHEN id = (SELECT MIN(id) FROM students WHERE id > (SELECT MIN(id) FROM students))
                   THEN 'Renamed Student' ELSE name END AS name, * EXCLUDE (id, name)
            FROM students WHERE id > (SELECT MIN(id) FROM students)"""
    assert_same(as_of(spark, root, "id", 2), con, v2)
    v0 = "SELECT * FROM students"
    assert_same(as_of(spark, root, "id", 0), con, v0)
    v4 = """SELECT id, name, latitude, longitude, age FROM students WHERE id > (SELECT MIN(id) FROM students)
            UNION ALL SELECT MAX(id) + 1, 'New Student', NULL, NULL, NULL FROM students"""
    assert_same(as_of(spark, root, "id", 4).select("id", "name", "latitude", "longitude", "age"), con, v4)
    for v in (5, 6):
        assert_same(as_of(spark, root, "id", v).select("id", "name", "latitude", "longitude", "age"), con, v4)
        assert_same(spark.read.parquet(f"{root}/optimized/v{v}").select("id", "name", "latitude", "longitude", "age"), con, v4)


def test_zorder_keeps_rows_and_narrows_ranges(spark, sf_dir):
    out = st.student_zorder_cluster(spark, sf_dir, n_files=8)
    assert_same(out, duck(sf_dir), "SELECT id, latitude, longitude, name FROM students")
    per_file = (out.withColumn("f", F.input_file_name()).where("latitude IS NOT NULL")
                .groupBy("f").agg((F.max("latitude") - F.min("latitude")).alias("lat"),
                                  (F.max("longitude") - F.min("longitude")).alias("lon")).collect())
    full = out.agg((F.max("latitude") - F.min("latitude")).alias("lat"),
                   (F.max("longitude") - F.min("longitude")).alias("lon")).first()
    assert len(per_file) >= 4
    # Each file covers a small share of the plane: the product of ranges shrinks.
    mean_area = sum(r.lat * r.lon for r in per_file) / len(per_file)
    assert mean_area < 0.5 * full.lat * full.lon


def test_one_extreme_value_leaves_the_others_their_order(spark, tmp_path):
    # Made-up points on a grid, one of them far away, one not a number and one null.
    rows = [(float(x), float(y)) for x in range(40) for y in range(40)] + [(1e12, -1e12), (float("nan"), 3.0), (None, 5.0)]
    out = zorder_cluster(spark.createDataFrame(rows, "x DOUBLE, y DOUBLE").repartition(4), ["x", "y"], f"{tmp_path}/z", 16)
    assert out.count() == len(rows)
    spans = (out.where("x < 1e6 AND NOT isnan(x)").groupBy(F.input_file_name())
             .agg((F.max("x") - F.min("x")).alias("x"), (F.max("y") - F.min("y")).alias("y")).collect())
    assert len(spans) == 16 and sum(r.x * r.y for r in spans) / 16 < 0.2 * 39 * 39

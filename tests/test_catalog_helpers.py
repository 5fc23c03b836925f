import datetime as dt
import tempfile

from pyspark.sql import functions as F

from larch.functions import sql_functions as fx
from larch.operators import catalog as c
from larch.operators.dml import delete_where, insert_select, merge_upsert, update_where
from larch.operators.transfers import apply_transfers


def test_from_records_and_generate_series(spark):
    # Made-up rows for the test.
    df = c.from_records(spark, {"Product": ["A", "B"], "Sales": [1.5, 2.0]}, "Product STRING, Sales DOUBLE")
    assert sorted(tuple(r) for r in df.collect()) == [("A", 1.5), ("B", 2.0)]
    df2 = c.from_records(spark, [{"id": 1, "name": "x"}, {"id": 2}], "id BIGINT, name STRING")
    assert sorted(tuple(r) for r in df2.collect()) == [(1, "x"), (2, None)]
    assert [r.n for r in c.generate_series(spark, 0, 10, 2).collect()] == [0, 2, 4, 6, 8, 10]


def test_map_from_pairs_last_wins(spark):
    df = spark.createDataFrame([(["a", "b", "a"], [1, 2, 3])], "k ARRAY<STRING>, v ARRAY<INT>")
    assert df.select(c.map_from_pairs(F.col("k"), F.col("v"))).first()[0] == {"b": 2, "a": 3}


def test_temp_table_does_not_follow_source(spark):
    src = spark.range(5)
    copy = c.temp_table(src.where("id < 3"), "larch_tmp_copy")
    assert spark.table("larch_tmp_copy").count() == 3 and copy.count() == 3


def test_copy_dataset_and_tables(spark):
    base = tempfile.mkdtemp(prefix="larch-copy-")
    spark.range(10).write.parquet(f"{base}/src")
    out = c.copy_dataset(spark, f"{base}/src", "parquet", f"{base}/dst", "json",
                         transform=lambda d: d.where("id % 2 = 0"))
    assert sorted(r.id for r in out.collect()) == [0, 2, 4, 6, 8]
    t = c.create_table(spark, "larch_users", "us_id VARCHAR(20), name VARCHAR(20)")
    assert t.columns == ["us_id", "name"]


def test_dml_small_cases(spark):
    # The insert-select, update and delete cases use small made-up rows.
    target = spark.createDataFrame([("oak",)], "id STRING")
    source = spark.createDataFrame([("ash",), ("elm",), ("a very long name",)], "n STRING")
    picked = source.where(F.length("n") == 3)
    assert sorted(r.id for r in insert_select(target, picked).collect()) == ["ash", "elm", "oak"]
    t = spark.createDataFrame([(1, 5, "a"), (2, None, "b"), (3, 7, "c")], "k INT, q INT, s STRING")
    up = update_where(t, {"q": F.col("q") + 1, "s": F.col("q").cast("string")}, F.col("q") > 5)
    assert sorted(tuple(r) for r in up.collect()) == [(1, 5, "a"), (2, None, "b"), (3, 8, "7")]
    assert sorted(r.k for r in delete_where(t, F.col("q") > 5).collect()) == [1, 2]
    # Shelf prices: one changes, one stays, one is new; a null price differs from a number.
    shelf = spark.createDataFrame([("pear", 3.0, "A7"), ("fig", None, "B2")], "fruit STRING, price DOUBLE, bay STRING")
    news = spark.createDataFrame([("fig", 9.5, "B2"), ("plum", 1.25, "A7")], "fruit STRING, price DOUBLE, bay STRING")
    merged = merge_upsert(shelf, news, ["fruit"], ["price", "bay"], ["price"], action_col="action")
    got = {r.fruit: (r.price, r.action) for r in merged.collect()}
    assert got == {"pear": (3.0, "unchanged"), "fig": (9.5, "updated"), "plum": (1.25, "inserted")}
    again = merge_upsert(merged.drop("action"), news, ["fruit"], ["price", "bay"], ["price"], action_col="action")
    assert {r.action for r in again.collect()} == {"unchanged"}


def test_transfer_conserves_stock(spark):
    stock = spark.createDataFrame([(1, 1, "s", "b", 10), (1, 2, "s", "b", 0)],
                                  "ProductID BIGINT, LocationID BIGINT, Shelf STRING, Bin STRING, Quantity INT")
    moves = spark.createDataFrame([(1, 1, 1, 2, 10, dt.datetime(2024, 1, 1)), (2, 1, 2, 3, 15, dt.datetime(2024, 1, 2)),
                                   (3, 1, 3, 3, 4, dt.datetime(2024, 1, 3)), (4, 1, 1, 2, 0, dt.datetime(2024, 1, 4))],
                                  "transfer_id BIGINT, ProductID BIGINT, FromLocationID BIGINT, "
                                  "ToLocationID BIGINT, Quantity INT, requested_at TIMESTAMP_NTZ")
    got = {(r.LocationID): (r.Quantity, r.net_change) for r in apply_transfers(stock, moves).collect()}
    assert got == {1: (0, -10), 2: (-5, -5), 3: (15, 15)}
    assert sum(q for q, _ in got.values()) == 10


def test_function_library(spark):
    names = fx.register_all(spark, suffix="bobby")
    row = spark.sql("SELECT tag_name('Ann', 'bobby') a, tag_name(NULL, 'x') b, raise_amount(5, 10000) c, lower_amount(5, 7) g, "
                    "line_price(3.00, 2) d, line_price(5.00, 9) e, tag_name_py('Bo') f").first()
    assert (row.a, row.b, row.c, row.g, float(row.d), float(row.e), row.f) == ("Ann bobby", None, 10005.0, -2.0, 6.0, 45.0, "Bo bobby")
    assert "tag_name" in names

"""What jobs leave behind in the catalog, and small patient jobs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larch.plans import audit, patients, quality
from larch.sources.tables import SCHEMAS

DAY = dt.date(2025, 3, 4)


def _save(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def treatments(spark, tmp_path):
    # Made-up treatments for the test; costs from 10 to 30.
    _save(spark, tmp_path, "treatments", [
        (1, 7, "Surgery", Decimal("10.00"), DAY), (2, 8, "Surgery", Decimal("30.00"), DAY),
        (3, 8, "Scan", Decimal("20.00"), DAY)])
    return str(tmp_path)


def test_change_log_keeps_every_run(spark, treatments):
    spark.sql("DROP TABLE IF EXISTS larch.treatment_cost_changes")
    first = audit.treatment_cost_audit(spark, treatments)
    second = audit.treatment_cost_audit(spark, treatments, factor="2")
    assert sorted((r.TreatmentID, r.OldCost, r.NewCost) for r in first.collect()) == [
        (1, Decimal("10.00"), Decimal("11.00")), (2, Decimal("30.00"), Decimal("33.00"))]
    assert sorted(r.NewCost for r in second.collect()) == [Decimal("20.00"), Decimal("60.00")]
    log = spark.table("larch.treatment_cost_changes")
    assert log.count() == 4 and log.select("run_id").distinct().count() == 2
    costs = {r.TreatmentID: r.Cost for r in spark.table("larch.repriced_treatments").collect()}
    assert costs == {1: Decimal("20.00"), 2: Decimal("60.00"), 3: Decimal("20.00")}


def test_updated_orders_hold_the_new_total(spark, tmp_path):
    # Made-up orders of one customer.
    _save(spark, tmp_path, "orders", [(1, 5, "O", 12.5, None, None), (2, 5, "O", 7.5, None, None)])
    _save(spark, tmp_path, "customer", [(5, "c", 1, 0.0, None)])
    row = audit.audited_order_update(spark, str(tmp_path), order=2, new_total=Decimal("99")).collect()
    assert [(r.SalesOrderID, r.totalsalesamount, r.OldTotalDue, r.NewTotalDue) for r in row] == [
        (2, Decimal("20"), Decimal("7.5"), Decimal("99"))]
    totals = {r.o_orderkey: r.o_totalprice for r in spark.table("larch.updated_orders").collect()}
    assert totals == {1: 12.5, 2: 99.0}


def test_clean_batch_is_published_scaled(spark, treatments):
    assert quality.validated_treatment_load(spark, treatments, "clean_treatments").count() == 0
    costs = {r.TreatmentID: float(r.Cost) for r in spark.table("larch.clean_treatments").collect()}
    assert costs == {1: 0.0, 2: 1.0, 3: 0.5}


def test_batch_with_an_issue_is_not_published(spark, tmp_path):
    # Made-up treatments, one without its cost.
    _save(spark, tmp_path, "treatments", [(1, 7, "Scan", None, DAY), (2, 8, "Scan", Decimal("3.00"), DAY)])
    issues = quality.validated_treatment_load(spark, str(tmp_path), "faulty_treatments").collect()
    assert [(r.check_name, r.column_name, r.violations) for r in issues] == [("missing", "Cost", 1)]
    assert not spark.catalog.tableExists("larch.faulty_treatments")


def test_inserts_that_are_let_through_reach_the_patients(spark, tmp_path):
    # Made-up patients and feed.
    _save(spark, tmp_path, "patients", [(1, "Ann", None, None, None, None, "Oslo")])
    at = dt.datetime(2025, 1, 1)
    _save(spark, tmp_path, "patient_feed", [(1, 2, "insert", "Bo", "Bern", at, 1), (2, 3, "INSERT", "Cy", "Rome", at, 1)])
    side = patients.patient_insert_redirect(spark, str(tmp_path), predicate=F.col("City") == "Rome")
    assert [r.PatientID for r in side.collect()] == [3]
    assert sorted(r.PatientID for r in spark.table("larch.extended_patients").collect()) == [1, 2]


def test_names_are_found_without_accents(spark, tmp_path):
    # Made-up names.
    _save(spark, tmp_path, "patients", [(i, name, None, None, None, None, None) for i, name in [
        (1, "Zo\u00eb  O'Hara-Li"), (2, " ZOE\u00a0\u00d8dra"), (2, "Zoe"), (3, None), (4, " ")]])
    found = patients.patient_name_index(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("o'hara-li", 1), ("zoe", 1), ("zoe", 2), ("\u00f8dra", 2)]


def test_dimension_after_each_batch(spark, tmp_path):
    # Made-up patients and feed: a move in batch 2, a departure in batch 4.
    _save(spark, tmp_path, "patients", [(1, "Ann", None, None, None, None, "Oslo")])
    day = [dt.datetime(2025, 1, n) for n in range(1, 9)]
    _save(spark, tmp_path, "patient_feed", [(1, 1, "UPDATE", "Ann", "Bern", day[2], 2), (2, 1, "DELETE", None, None, day[5], 4)])

    def after(batch):
        rows = patients.patient_dimension_after_batch(spark, str(tmp_path), batch).collect()
        return sorted((r.City, r.valid_to, r.is_current) for r in rows)

    assert after(-3) == after(1) == [("Oslo", None, True)]
    assert after(2) == after(3) == [("Bern", None, True), ("Oslo", day[2], False)]
    assert after(4) == [("Bern", day[5], False), ("Oslo", day[2], False)]

import pytest

from larch.plans import hospital as h
from tests.oracle import assert_same, duck

CASES = [
    (h.hospital_gold_build, h.GOLD_TREATMENT_COST_SQL, False),
    (h.cheapest_hospital, h.CHEAPEST_HOSPITAL_SQL, False),
    (h.treatment_cost_for_type, h.TREATMENT_COST_FOR_TYPE_SQL, False),
    (h.gold_external_table, h.GOLD_TREATMENT_COST_SQL, False),
    (h.patient_total_cost, h.PATIENT_TOTAL_COST_SQL, False),
    (h.average_length_of_stay, h.AVERAGE_LENGTH_OF_STAY_SQL, False),
    (h.visits_by_diagnosis, h.VISITS_BY_DIAGNOSIS_SQL, False),
    (h.cost_by_treatment_type, h.COST_BY_TREATMENT_TYPE_SQL, True),
    (h.product_sales_ranking, h.PRODUCT_SALES_RANKING_SQL, True),
    (h.complete_treatments, h.COMPLETE_TREATMENTS_SQL, False),
    (h.above_average_cost_treatments, h.ABOVE_AVERAGE_COST_TREATMENTS_SQL, False),
    (h.cost_by_clean_treatment_type, h.COST_BY_CLEAN_TREATMENT_TYPE_SQL, False),
    (h.monthly_cost_pivot, h.MONTHLY_COST_PIVOT_SQL, False),
    (h.cost_per_visit, h.COST_PER_VISIT_SQL, False),
    (h.staffing_levels, h.STAFFING_LEVELS_SQL, False),
    (h.staffing_by_role, h.STAFFING_BY_ROLE_SQL, False),
    (h.active_staff_percentage, h.ACTIVE_STAFF_PERCENTAGE_SQL, False),
    (h.hospital_scorecard, h.HOSPITAL_SCORECARD_SQL, False),
    (h.busiest_staff_per_hospital, h.BUSIEST_STAFF_PER_HOSPITAL_SQL, False),
    (h.diagnosis_cost_by_hospital, h.DIAGNOSIS_COST_BY_HOSPITAL_SQL, False),
    (h.patient_journey_summary, h.PATIENT_JOURNEY_SUMMARY_SQL, False),
    (h.referential_integrity_report, h.REFERENTIAL_INTEGRITY_REPORT_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, fn, sql, ordered, which):
    import os
    from tests.conftest import DATA_ROOT
    d = os.path.join(DATA_ROOT, which)
    assert_same(fn(spark, d), duck(d), sql, ordered=ordered)


def test_describe_gold_table(spark, sf_dir):
    rows = [tuple(r) for r in h.describe_gold_table(spark, sf_dir).collect()]
    assert rows == [("HospitalName", "string"), ("TreatmentType", "string"),
                    ("TreatmentCost", "decimal(22,2)")]


def test_staff_partition_layout(spark, sf_dir):
    import duckdb
    rows = h.staff_partition_layout(spark, sf_dir).collect()
    total = duckdb.connect().execute(f"SELECT COUNT(*) FROM '{sf_dir}/staffs.parquet'").fetchone()[0]
    assert 1 <= len(rows) <= 5
    assert sum(r.rows for r in rows) == total


SKEWED = [
    (h.hospital_gold_build, h.GOLD_TREATMENT_COST_SQL),
    (h.hospital_scorecard, h.HOSPITAL_SCORECARD_SQL),
    (h.diagnosis_cost_by_hospital, h.DIAGNOSIS_COST_BY_HOSPITAL_SQL),
    (h.patient_journey_summary, h.PATIENT_JOURNEY_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", SKEWED, ids=[c[0].__name__ for c in SKEWED])
def test_skew_split_path_on_real_hot_keys(spark, sf_dir, monkeypatch, fn, sql):
    from larch.operators import relational
    # Force every dimension lookup through the split path; the triage desk is hot.
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(relational, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(relational, "SALT_BUCKETS", 5)
    assert_same(fn(spark, sf_dir), duck(sf_dir), sql)


def test_external_table_drop_keeps_files(spark, sf_dir):
    df = h.gold_external_table(spark, sf_dir)
    path = [r for r in spark.sql("DESCRIBE TABLE EXTENDED larch.hospital_treatment_cost_external").collect()
            if r.col_name == "Location"][0].data_type
    n = df.count()
    spark.sql("DROP TABLE larch.hospital_treatment_cost_external")
    assert spark.read.parquet(path).count() == n
    assert spark.table("larch.hospital_treatment_cost_managed").count() == n

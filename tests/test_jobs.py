import os

import pytest

from larch.plans import apps, audit, orders, quality, series, stays, supply, visits
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same, duck

CASES = [
    (visits.visit_latest_version, visits.VISIT_LATEST_VERSION_SQL, False),
    (visits.late_visit_report, visits.LATE_VISIT_REPORT_SQL, False),
    (visits.daily_visit_series, visits.DAILY_VISIT_SERIES_SQL, True),
    (visits.patient_visit_gaps, visits.PATIENT_VISIT_GAPS_SQL, False),
    (visits.first_visit_per_patient, visits.FIRST_VISIT_PER_PATIENT_SQL, False),
    (visits.patient_diagnosis_map, visits.PATIENT_DIAGNOSIS_MAP_SQL, False),
    (visits.staff_visit_labels, visits.STAFF_VISIT_LABELS_SQL, False),
    (quality.validated_treatment_load, quality.VALIDATED_TREATMENT_LOAD_SQL, False),
    (quality.visit_missing_profile, quality.VISIT_MISSING_PROFILE_SQL, False),
    (quality.student_outlier_check, quality.STUDENT_OUTLIER_CHECK_SQL, False),
    (quality.student_numeric_profile, quality.STUDENT_NUMERIC_PROFILE_SQL, False),
    (quality.patient_constraint_check, quality.PATIENT_CONSTRAINT_CHECK_SQL, False),
    (quality.cost_minmax_normalize, quality.COST_MINMAX_NORMALIZE_SQL, False),
    (quality.cost_zscore_standardize, quality.COST_ZSCORE_STANDARDIZE_SQL, False),
    (quality.cost_trend_line, quality.COST_TREND_LINE_SQL, False),
    (orders.customer_sales_total, orders.CUSTOMER_SALES_TOTAL_SQL, False),
    (orders.product_quantity_in_range, orders.PRODUCT_QUANTITY_IN_RANGE_SQL, False),
    (orders.line_price_function, orders.LINE_PRICE_FUNCTION_SQL, False),
    (orders.customers_of_nation, orders.CUSTOMERS_OF_NATION_SQL, False),
    (orders.parameterized_staff_report, orders.PARAMETERIZED_STAFF_REPORT_SQL, False),
    (audit.audited_order_update, audit.AUDITED_ORDER_UPDATE_SQL, False),
    (audit.treatment_cost_audit, audit.TREATMENT_COST_AUDIT_SQL, False),
    (supply.supply_transfer_apply, supply.SUPPLY_TRANSFER_APPLY_SQL, False),
    (supply.supply_negative_balances, supply.SUPPLY_NEGATIVE_BALANCES_SQL, False),
    (supply.supply_shortage_periods, supply.SUPPLY_SHORTAGE_PERIODS_SQL, False),
    (supply.supply_rebalance_plan, supply.SUPPLY_REBALANCE_PLAN_SQL, False),
    (visits.patient_care_episodes, visits.PATIENT_CARE_EPISODES_SQL, False),
    (visits.notes_text_archive, visits.NOTES_TEXT_ARCHIVE_SQL, False),
    (orders.shared_function_report, orders.SHARED_FUNCTION_REPORT_SQL, False),
    (series.treatment_cost_moving_average, series.TREATMENT_COST_MOVING_AVERAGE_SQL, False),
    (series.user_spend_moving_average, series.USER_SPEND_MOVING_AVERAGE_SQL, False),
    (series.embedding_norms, series.EMBEDDING_NORMS_SQL, False),
    (series.daily_treatment_cost_series, series.DAILY_TREATMENT_COST_SERIES_SQL, True),
    (stays.daily_inpatient_census, stays.DAILY_INPATIENT_CENSUS_SQL, False),
    (stays.stay_survival_curve, stays.STAY_SURVIVAL_CURVE_SQL, False),
    (stays.inpatient_stay_bill, stays.INPATIENT_STAY_BILL_SQL, False),
    (visits.visit_archive_view, visits.VISIT_ARCHIVE_VIEW_SQL, False),
    (apps.app_top_chart, apps.APP_TOP_CHART_SQL, True),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, fn, sql, ordered, which):
    d = os.path.join(DATA_ROOT, which)
    assert_same(fn(spark, d), duck(d), sql, ordered=ordered)

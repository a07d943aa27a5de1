"""Bill, revenue, scheduling and patient reports against DuckDB."""

from __future__ import annotations

import pytest

from clinicflow.plans import billing, patients, records, revenue, scheduling
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (billing.bill_totals_per_appointment, billing.BILL_TOTALS_PER_APPOINTMENT_SQL),
    (billing.bills_per_appointment_distribution, billing.BILLS_PER_APPOINTMENT_DISTRIBUTION_SQL),
    (billing.unbilled_completed_appointments, billing.UNBILLED_COMPLETED_APPOINTMENTS_SQL),
    (billing.patient_outstanding_balance, billing.PATIENT_OUTSTANDING_BALANCE_SQL),
    (billing.payment_state_mismatch, billing.PAYMENT_STATE_MISMATCH_SQL),
    (billing.overdue_bills, billing.OVERDUE_BILLS_SQL),
    (billing.receivables_aging, billing.RECEIVABLES_AGING_SQL),
    (billing.bill_amount_outliers, billing.BILL_AMOUNT_OUTLIERS_SQL),
    (revenue.revenue_by_department, revenue.REVENUE_BY_DEPARTMENT_SQL),
    (revenue.revenue_by_specialty, revenue.REVENUE_BY_SPECIALTY_SQL),
    (revenue.monthly_revenue_by_payment_method, revenue.MONTHLY_REVENUE_BY_PAYMENT_METHOD_SQL),
    (revenue.revenue_rollup, revenue.REVENUE_ROLLUP_SQL),
    (revenue.cumulative_daily_revenue, revenue.CUMULATIVE_DAILY_REVENUE_SQL),
    (revenue.revenue_month_over_month, revenue.REVENUE_MONTH_OVER_MONTH_SQL),
    (revenue.top_doctors_by_revenue, revenue.TOP_DOCTORS_BY_REVENUE_SQL),
    (scheduling.doctor_monthly_workload, scheduling.DOCTOR_MONTHLY_WORKLOAD_SQL),
    (scheduling.appointment_status_rates_by_doctor,
     scheduling.APPOINTMENT_STATUS_RATES_BY_DOCTOR_SQL),
    (scheduling.doctor_load_vs_department, scheduling.DOCTOR_LOAD_VS_DEPARTMENT_SQL),
    (scheduling.doctor_rolling_7day_load, scheduling.DOCTOR_ROLLING_7DAY_LOAD_SQL),
    (scheduling.department_daily_schedule, scheduling.DEPARTMENT_DAILY_SCHEDULE_SQL),
    (scheduling.status_payment_crosstab, scheduling.STATUS_PAYMENT_CROSSTAB_SQL),
    (scheduling.appointments_by_weekday_hour, scheduling.APPOINTMENTS_BY_WEEKDAY_HOUR_SQL),
    (scheduling.top_visit_reasons, scheduling.TOP_VISIT_REASONS_SQL),
    (scheduling.double_booked_slots, scheduling.DOUBLE_BOOKED_SLOTS_SQL),
    (scheduling.same_day_multi_visits, scheduling.SAME_DAY_MULTI_VISITS_SQL),
    (patients.patient_visit_history, patients.PATIENT_VISIT_HISTORY_SQL),
    (patients.patient_revisit_intervals, patients.PATIENT_REVISIT_INTERVALS_SQL),
    (patients.repeat_cancellers, patients.REPEAT_CANCELLERS_SQL),
    (patients.monthly_active_patients, patients.MONTHLY_ACTIVE_PATIENTS_SQL),
    (patients.shared_er_numbers, patients.SHARED_ER_NUMBERS_SQL),
    (patients.patient_age_at_visit, patients.PATIENT_AGE_AT_VISIT_SQL),
    (patients.visits_outside_own_doctor, patients.VISITS_OUTSIDE_OWN_DOCTOR_SQL),
    (records.department_directory, records.DEPARTMENT_DIRECTORY_SQL),
    (records.doctor_schedule_gaps, records.DOCTOR_SCHEDULE_GAPS_SQL),
    (records.patient_retention_cohorts, records.PATIENT_RETENTION_COHORTS_SQL),
    (records.check_key_change, records.CHECK_KEY_CHANGE_SQL),
    (records.merge_duplicate_patients, records.MERGE_DUPLICATE_PATIENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    got = spark_rows(job(spark, base))
    want = duck_rows(duck(base), sql)
    assert got, "the tables should give this report some rows"
    assert_same_rows(got, want)

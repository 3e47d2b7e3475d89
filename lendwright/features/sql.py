"""DuckDB reference SQL for the feature queries. Tests compare the Spark jobs against it."""


def _application_features_sql(table: str) -> str:
    return f"""
SELECT *,
       amt_income_total / nullif(amt_credit, 0) AS income_to_credit_ratio,
       amt_annuity / (amt_income_total / 12) AS annuity_to_income_ratio,
       amt_credit / nullif(amt_goods_price, 0) AS credit_to_goods_ratio,
       -days_birth / 365 AS age_years,
       CASE WHEN days_employed > 0 THEN 0 ELSE -days_employed / 365 END AS employment_duration_years,
       days_employed / nullif(days_birth, 0) AS days_employed_ratio,
       amt_income_total / nullif(cnt_fam_members, 0) AS income_per_family_member
FROM (SELECT * REPLACE (nullif(amt_income_total, 0) AS amt_income_total) FROM {table})
"""


APPLICATION_FEATURES = _application_features_sql("stg_application_train")

BUREAU_FEATURES = """
SELECT sk_id_curr,
       count(sk_id_bureau) AS bureau_num_loans,
       count(*) FILTER (credit_active = 'Active') AS bureau_active_loans,
       count(*) FILTER (credit_active = 'Closed') AS bureau_closed_loans,
       count(*) FILTER (credit_type = 'Consumer credit') AS bureau_consumer_loans,
       count(*) FILTER (credit_type = 'Mortgage') AS bureau_mortgage_loans,
       coalesce(sum(amt_credit_sum), 0) AS bureau_total_credit_sum,
       coalesce(sum(amt_credit_sum_debt), 0) AS bureau_total_debt_sum,
       nullif(sum(amt_credit_sum_limit), 0) AS bureau_total_limit_sum,
       max(credit_day_overdue) AS bureau_max_overdue_days,
       avg(days_credit) AS bureau_avg_days_credit,
       min(days_credit) AS bureau_min_days_credit,
       bureau_total_debt_sum / bureau_total_limit_sum AS bureau_debt_to_limit_ratio
FROM stg_bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

BUREAU_BALANCE_FEATURES = """
SELECT sk_id_curr,
       count(months_balance) AS bb_months_on_books,
       count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS bb_bad_months,
       max(months_balance) AS bb_last_month,
       bb_bad_months / nullif(bb_months_on_books, 0) AS bb_bad_month_share
FROM stg_bureau_balance JOIN stg_bureau USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

PREVIOUS_APPLICATION_FEATURES = """
SELECT sk_id_curr,
       count(sk_id_prev) AS prev_num_applications,
       count(*) FILTER (name_contract_status = 'Approved') AS prev_num_approved,
       count(*) FILTER (name_contract_status = 'Refused') AS prev_num_refused,
       avg(amt_credit) AS prev_avg_amt_credit,
       max(amt_credit) AS prev_max_amt_credit,
       count(*) FILTER (name_contract_type = 'Cash loans') AS prev_cash_loans,
       count(*) FILTER (name_contract_type = 'Consumer loans') AS prev_consumer_loans,
       min(days_decision) AS prev_days_decision_last,
       prev_num_approved / nullif(prev_num_applications, 0) AS prev_approval_rate
FROM stg_previous_application
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

_TIMED_PAYMENTS = """
SELECT *,
       CASE WHEN days_entry_payment < days_instalment THEN 0 ELSE days_entry_payment - days_instalment END AS days_late,
       CASE WHEN days_instalment < days_entry_payment THEN 0 ELSE days_instalment - days_entry_payment END
           AS days_early,
       coalesce(amt_payment = 0, false) AS is_missed
FROM stg_installments_payments
"""

PAYMENT_TIMING = f"""
SELECT loans.sk_id_curr, payments.*
FROM ({_TIMED_PAYMENTS}) payments LEFT JOIN stg_previous_application loans USING (sk_id_prev)
"""

INSTALLMENT_LOAN_FEATURES = f"""
SELECT sk_id_prev,
       count(num_instalment_number) AS inst_total_installments,
       coalesce(sum(amt_payment), 0) AS inst_paid_total,
       coalesce(sum(amt_instalment), 0) AS inst_instalment_total,
       count(*) FILTER (is_missed) AS inst_missed_installments,
       avg(days_late) AS inst_avg_payment_delay_days,
       max(days_late) AS inst_max_payment_delay_days,
       count(*) FILTER (days_early > 0) / count(*) AS inst_share_early_payments,
       inst_missed_installments / nullif(inst_total_installments, 0) AS inst_missed_installment_ratio
FROM ({_TIMED_PAYMENTS})
WHERE sk_id_prev IS NOT NULL
GROUP BY sk_id_prev
"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr,
       coalesce(sum(inst_total_installments), 0)::BIGINT AS inst_total_installments,
       coalesce(sum(inst_missed_installments), 0)::BIGINT AS inst_missed_installments,
       avg(inst_missed_installment_ratio) AS inst_missed_installment_ratio,
       avg(inst_avg_payment_delay_days) AS inst_avg_payment_delay_days,
       max(inst_max_payment_delay_days) AS inst_max_payment_delay_days,
       avg(inst_share_early_payments) AS inst_share_early_payments
FROM stg_previous_application LEFT JOIN ({INSTALLMENT_LOAN_FEATURES}) USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

POS_LOAN_FEATURES = """
SELECT sk_id_prev,
       count(months_balance) AS pos_months_on_books,
       max(sk_dpd) AS pos_max_dpd,
       avg(sk_dpd) AS pos_avg_dpd,
       count(*) FILTER (sk_dpd > 0) AS pos_bad_status_months,
       count(*) FILTER (name_contract_status = 'Active') > 0 AS pos_active_flag,
       count(*) FILTER (name_contract_status = 'Completed') > 0 AS pos_completed_flag
FROM stg_pos_cash_balance
WHERE sk_id_prev IS NOT NULL
GROUP BY sk_id_prev
"""

POS_FEATURES = f"""
SELECT sk_id_curr,
       count(*) AS pos_total_loans,
       count(*) FILTER (pos_active_flag) AS pos_active_loans,
       count(*) FILTER (pos_completed_flag) AS pos_completed_loans,
       avg(pos_avg_dpd) AS pos_avg_dpd,
       max(pos_max_dpd) AS pos_max_dpd,
       sum(pos_bad_status_months)::BIGINT AS pos_bad_status_months,
       sum(pos_months_on_books)::BIGINT AS pos_months_on_books
FROM stg_previous_application JOIN ({POS_LOAN_FEATURES}) USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

CARD_ACCOUNT_FEATURES = """
SELECT sk_id_prev,
       count(months_balance) AS cc_months_on_books,
       avg(amt_balance / nullif(amt_credit_limit_actual, 0)) AS cc_avg_utilization,
       max(amt_balance / nullif(amt_credit_limit_actual, 0)) AS cc_max_utilization,
       count(*) FILTER (amt_balance < 0) AS cc_overlimit_months,
       coalesce(sum(amt_drawings_current), 0) AS cc_total_drawings,
       coalesce(sum(amt_drawings_atm_current), 0) AS cc_total_drawings_atm,
       avg(amt_payment_total_current) AS cc_min_payment_ratio
FROM stg_credit_card_balance
WHERE sk_id_prev IS NOT NULL
GROUP BY sk_id_prev
"""

CARD_FEATURES = f"""
SELECT sk_id_curr,
       count(*) AS cc_total_cards,
       sum(cc_months_on_books)::BIGINT AS cc_months_on_books,
       avg(cc_avg_utilization) AS cc_avg_utilization,
       max(cc_max_utilization) AS cc_max_utilization,
       sum(cc_overlimit_months)::BIGINT AS cc_overlimit_months,
       sum(cc_total_drawings) AS cc_total_drawings,
       sum(cc_total_drawings_atm) AS cc_total_drawings_atm,
       sum(cc_total_drawings_atm) / nullif(sum(cc_total_drawings), 0) AS cc_cash_advance_share
FROM stg_previous_application JOIN ({CARD_ACCOUNT_FEATURES}) USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

REPORTING_FEATURES = f"""
WITH payments AS (
    SELECT sk_id_prev, count(*) FILTER (days_entry_payment <= days_instalment) / count(*) AS on_time
    FROM stg_installments_payments GROUP BY sk_id_prev
), cards AS (
    SELECT sk_id_prev, sum(coalesce(amt_balance, 0)) AS balance, sum(coalesce(amt_credit_limit_actual, 0)) AS allowed,
           avg(amt_payment_total_current) AS payment
    FROM stg_credit_card_balance GROUP BY sk_id_prev
)
SELECT sk_id_curr,
       avg(on_time) AS on_time_payment_ratio,
       avg(pos_active_flag::INTEGER) AS pos_status_ratio,
       sum(balance) / nullif(sum(allowed), 0) AS cc_balance_to_limit_ratio,
       avg(payment) AS cc_avg_payment
FROM stg_previous_application
LEFT JOIN payments USING (sk_id_prev)
LEFT JOIN ({POS_LOAN_FEATURES}) USING (sk_id_prev)
LEFT JOIN cards USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""


def _feature_table_sql(table: str) -> str:
    return f"""
SELECT *
FROM ({_application_features_sql(table)})
LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({BUREAU_BALANCE_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({POS_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({CARD_FEATURES}) USING (sk_id_curr)
"""


LABELLED_FEATURE_TABLE = _feature_table_sql("stg_application_train")
NEW_FEATURE_TABLE = _feature_table_sql("stg_application_test")

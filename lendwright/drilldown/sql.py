"""DuckDB SQL reference implementations of the drilldown queries. Tests compare the Spark results against these."""

from lendwright.features.sql import (
    APPLICATION_FEATURES,
    BUREAU_FEATURES,
    INSTALLMENT_LOAN_FEATURES,
    POS_LOAN_FEATURES,
)

STATED_HOUSEHOLDS = """
SELECT sk_id_curr, nullif(amt_income_total, 0) AS amt_income_total, nullif(cnt_fam_members, 0) AS cnt_fam_members
FROM stg_application_train
"""

EMPLOYMENT_DAYS = """
SELECT sk_id_curr, days_employed, if(days_employed > 0, 0, days_employed) AS days_in_job FROM stg_application_train
"""

BUREAU_LOAN_AGES = "SELECT sk_id_bureau, sk_id_curr, -days_credit / 365 AS years_since_opened FROM stg_bureau"

CARD_MONTH_UTILIZATION = """
SELECT sk_id_prev, months_balance, amt_balance / nullif(amt_credit_limit_actual, 0) AS utilization
FROM stg_credit_card_balance
"""

BUREAU_MONTH_ARREARS = """
SELECT *, if(status IN ('1', '2', '3', '4', '5'), 1, 0)::BIGINT AS is_bad_status FROM stg_bureau_balance
"""

POS_MONTH_FLAGS = """
SELECT sk_id_prev, months_balance, (sk_dpd > 0) IS TRUE AS is_past_due,
       (name_contract_status = 'Active') IS TRUE AS is_active
FROM stg_pos_cash_balance
"""

BUREAU_MONTHS_WITH_OWNER = """
SELECT months.*, sk_id_curr FROM stg_bureau_balance months LEFT JOIN stg_bureau USING (sk_id_bureau)
"""

POS_LOANS_WITH_OWNER = f"""
SELECT loans.*, sk_id_curr FROM ({POS_LOAN_FEATURES}) loans LEFT JOIN stg_previous_application USING (sk_id_prev)
"""

PREVIOUS_APPLICATIONS_WITH_REPAYMENT = f"""
SELECT *
FROM (SELECT sk_id_prev, sk_id_curr, name_contract_status FROM stg_previous_application)
LEFT JOIN ({INSTALLMENT_LOAN_FEATURES}) USING (sk_id_prev)
"""

AFFORDABILITY_AND_OUTSIDE_DEBT = f"""
SELECT * FROM ({APPLICATION_FEATURES}) LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)
"""

BOOKED_PAYMENTS_PER_LOAN = """
SELECT sk_id_prev, count(*) AS records, count(num_instalment_number) AS numbered, count(days_entry_payment) AS dated,
       count(amt_payment) AS booked
FROM stg_installments_payments WHERE sk_id_prev IS NOT NULL GROUP BY sk_id_prev
"""

OUTSIDE_DEBT_BY_CREDIT_TYPE = """
SELECT credit_type, coalesce(sum(amt_credit_sum), 0) AS total_credit,
       coalesce(sum(amt_credit_sum_debt), 0) AS total_debt, coalesce(sum(amt_credit_sum_limit), 0) AS total_limit
FROM stg_bureau WHERE credit_type IS NOT NULL GROUP BY credit_type
"""

CARD_USE_BY_MONTH = """
SELECT months_balance, avg(amt_balance) AS mean_balance,
       avg(amt_balance / nullif(amt_credit_limit_actual, 0)) AS mean_utilization,
       avg(amt_payment_total_current) AS mean_payment
FROM stg_credit_card_balance WHERE months_balance IS NOT NULL GROUP BY months_balance
"""

BUREAU_REPORT_SPANS = """
SELECT sk_id_bureau, min(months_balance) AS first_month, max(months_balance) AS last_month
FROM stg_bureau_balance WHERE sk_id_bureau IS NOT NULL GROUP BY sk_id_bureau
"""

DECISIONS_BY_PRODUCT = """
SELECT name_contract_type, count(*) AS applications, count(*) FILTER (name_contract_status = 'Approved') AS approved,
       count(*) FILTER (name_contract_status = 'Refused') AS refused
FROM stg_previous_application WHERE name_contract_type IS NOT NULL GROUP BY name_contract_type
"""

PUNCTUALITY_BY_INSTALLMENT = """
SELECT num_instalment_number,
       count(*) FILTER (days_entry_payment < days_instalment) / count(*) AS early_share,
       count(*) FILTER (days_entry_payment > days_instalment) / count(*) AS late_share,
       count(*) FILTER (amt_payment = 0) / count(*) AS missed_share
FROM stg_installments_payments WHERE num_instalment_number IS NOT NULL GROUP BY num_instalment_number
"""

CARD_WARNING_SIGNS = """
SELECT sk_id_prev,
       count(*) FILTER (amt_balance / nullif(amt_credit_limit_actual, 0) > 1) > 0 AS ever_over_limit,
       count(*) FILTER (amt_credit_limit_actual = 0) > 0 AS ever_frozen,
       count(*) FILTER (amt_drawings_atm_current > 0) > 0 AS ever_drew_cash
FROM stg_credit_card_balance WHERE sk_id_prev IS NOT NULL GROUP BY sk_id_prev
"""

POS_LOAN_STATES_BY_AGE = f"""
SELECT pos_months_on_books, count(*) AS loans, count(*) FILTER (pos_active_flag) AS active_loans,
       count(*) FILTER (pos_completed_flag) AS completed_loans
FROM ({POS_LOAN_FEATURES}) GROUP BY pos_months_on_books
"""

CASH_SHARE_BY_MONTH = """
SELECT months_balance, coalesce(sum(amt_drawings_current), 0) AS total_drawings,
       coalesce(sum(amt_drawings_atm_current), 0) AS cash_drawings,
       cash_drawings / nullif(total_drawings, 0) AS cash_share
FROM stg_credit_card_balance WHERE months_balance IS NOT NULL GROUP BY months_balance
"""

REPAID_SHARE_PER_APPLICANT = f"""
SELECT sk_id_curr, count(*) AS loans,
       avg(inst_paid_total / nullif(inst_instalment_total, 0)) AS mean_repaid_share,
       min(inst_paid_total / nullif(inst_instalment_total, 0)) AS worst_repaid_share,
       sum(inst_paid_total) / nullif(sum(inst_instalment_total), 0) AS pooled_repaid_share
FROM stg_previous_application JOIN ({INSTALLMENT_LOAN_FEATURES}) USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

"""DuckDB reference queries for the portfolio reports. Tests compare the Spark output against these."""

from lendwright.features.sql import (
    BUREAU_BALANCE_FEATURES,
    INSTALLMENT_FEATURES,
    LABELLED_FEATURE_TABLE,
)

SCORECARD_BUCKETS = """
SELECT sk_id_curr, legacy_pd AS pd_default,
       CASE WHEN legacy_pd < 0.05 THEN 'Low' WHEN legacy_pd < 0.20 THEN 'Medium' ELSE 'High' END AS risk_bucket
FROM legacy_scorecard
"""

PORTFOLIO = f"""
SELECT *, pd_default * 0.45 * amt_credit AS expected_loss
FROM stg_application_train JOIN ({SCORECARD_BUCKETS}) USING (sk_id_curr)
"""

EXPECTED_LOSSES = (
    f"SELECT sk_id_curr, pd_default, amt_credit, expected_loss FROM ({PORTFOLIO})"
)

RISK_BUCKET_AND_EXPECTED_LOSS = f"""
SELECT dataset, sk_id_curr, pd_default, risk_bucket, pd_default * 0.45 * amt_credit AS expected_loss
FROM (
    SELECT 'train' AS dataset, sk_id_curr, amt_credit FROM stg_application_train
    UNION ALL
    SELECT 'test', sk_id_curr, amt_credit FROM stg_application_test
)
JOIN ({SCORECARD_BUCKETS}) USING (sk_id_curr)
"""

PD_DISTRIBUTION = f"""
WITH scored AS (SELECT * FROM ({PORTFOLIO}) WHERE pd_default IS NOT NULL)
SELECT pd_bin, pd_bin / 20 AS pd_from, (pd_bin + 1) / 20 AS pd_to, count(sk_id_curr) AS applicants,
       count(sk_id_curr) / nullif((SELECT count(*) FROM scored), 0) AS applicant_share,
       coalesce(sum(expected_loss), 0) AS total_expected_loss
FROM range(20) bins(pd_bin) LEFT JOIN scored ON least(floor(pd_default * 20), 19) = pd_bin
GROUP BY pd_bin
"""

RISK_BUCKET_SUMMARY = f"""
SELECT risk_bucket, count(*) AS applicants, count(*) / sum(count(*)) OVER () AS applicant_share,
       avg(pd_default) AS mean_pd, avg(target) AS default_rate, coalesce(sum(amt_credit), 0) AS total_exposure,
       coalesce(sum(expected_loss), 0) AS total_expected_loss
FROM ({PORTFOLIO})
GROUP BY risk_bucket
"""

RISK_BUCKET_TOTALS = f"""
SELECT branch, risk_bucket, count(*) AS applicants, avg(pd_default) AS mean_pd,
       coalesce(sum(amt_credit), 0) AS total_exposure, coalesce(sum(expected_loss), 0) AS total_expected_loss
FROM ({PORTFOLIO})
GROUP BY branch, risk_bucket
"""

EXPECTED_LOSS_BY_GROUP = f"""
SELECT segment, education, count(*) AS applicants, coalesce(sum(amt_credit), 0) AS total_exposure,
       coalesce(sum(expected_loss), 0) AS total_expected_loss, avg(expected_loss) AS mean_expected_loss,
       total_expected_loss / nullif(total_exposure, 0) AS loss_rate
FROM ({PORTFOLIO})
GROUP BY segment, education
"""

INCOME_VS_CREDIT = f"""
SELECT CASE WHEN income IS NULL THEN -1 WHEN income < 75000 THEN 0 WHEN income < 125000 THEN 1
            WHEN income < 200000 THEN 2 WHEN income < 300000 THEN 3 ELSE 4 END::BIGINT AS income_band,
       CASE WHEN amt_credit IS NULL THEN -1 WHEN amt_credit < 200000 THEN 0 WHEN amt_credit < 400000 THEN 1
            WHEN amt_credit < 800000 THEN 2 WHEN amt_credit < 1600000 THEN 3 ELSE 4 END::BIGINT AS credit_band,
       count(*) AS applicants, avg(income / nullif(amt_credit, 0)) AS mean_income_to_credit_ratio,
       avg(pd_default) AS mean_pd, coalesce(sum(expected_loss), 0) AS total_expected_loss
FROM (SELECT *, nullif(amt_income_total, 0) AS income FROM ({PORTFOLIO}))
GROUP BY income_band, credit_band
"""

RISK_SEGMENTATION = f"""
SELECT grouping(branch, gender, age_band) AS rolled_up, branch, gender, age_band, count(*) AS applicants,
       avg(pd_default) AS mean_pd, avg(target) AS default_rate, avg((risk_bucket = 'High')::INTEGER) AS high_risk_share,
       coalesce(sum(expected_loss), 0) AS total_expected_loss
FROM (SELECT *, 10 * floor(-days_birth / 3650)::BIGINT AS age_band FROM ({PORTFOLIO}))
GROUP BY CUBE (branch, gender, age_band)
HAVING count(*) > 0
"""

RISK_POLICY_SCENARIOS = f"""
SELECT policy, risk_bucket AS base_bucket,
       CASE WHEN pd_default < low THEN 'Low' WHEN pd_default < medium THEN 'Medium' ELSE 'High' END AS policy_bucket,
       count(*) AS applicants, coalesce(sum(amt_credit), 0) AS total_exposure,
       coalesce(sum(pd_default * lost * amt_credit), 0) AS total_expected_loss
FROM (
    SELECT *, unnest(['base', 'strict', 'lenient']) AS policy, unnest([0.05, 0.03, 0.10]) AS low,
           unnest([0.20, 0.10, 0.30]) AS medium, unnest([0.45, 0.60, 0.35]) AS lost
    FROM ({PORTFOLIO})
)
GROUP BY policy, base_bucket, policy_bucket
"""

TOP_EXPECTED_LOSS_BY_BRANCH = f"""
SELECT branch, row_number() OVER (PARTITION BY branch ORDER BY expected_loss DESC, sk_id_curr) AS loss_rank,
       sk_id_curr, pd_default, amt_credit, expected_loss,
       expected_loss / nullif(sum(expected_loss) OVER (PARTITION BY branch), 0) AS branch_loss_share
FROM ({PORTFOLIO})
WHERE expected_loss IS NOT NULL
QUALIFY loss_rank <= 10
"""

RISK_BY_REPAYMENT_HISTORY = f"""
SELECT CASE WHEN delay > 90 THEN '91+' WHEN delay > 30 THEN '31-90' WHEN delay > 0 THEN '1-30'
            WHEN delay = 0 THEN '0' ELSE 'none' END AS delay_band,
       coalesce(bb_bad_months > 0, false) AS bureau_arrears, count(*) AS applicants, avg(pd_default) AS mean_pd,
       avg(target) AS default_rate, coalesce(sum(expected_loss), 0) AS total_expected_loss
FROM ({PORTFOLIO})
LEFT JOIN (SELECT sk_id_curr, inst_max_payment_delay_days AS delay FROM ({INSTALLMENT_FEATURES})) USING (sk_id_curr)
LEFT JOIN ({BUREAU_BALANCE_FEATURES}) USING (sk_id_curr)
GROUP BY delay_band, bureau_arrears
"""

RISK_DRIVER_CORRELATIONS = f"""
WITH derived AS (
    SELECT COLUMNS(* EXCLUDE (
        sk_id_curr, amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_birth, days_employed,
        cnt_fam_members, segment, branch, gender, education, occupation, ext_rating_1, ext_rating_2, car_age,
        guarantor_income
    ))::DOUBLE
    FROM ({LABELLED_FEATURE_TABLE}) JOIN legacy_scorecard USING (sk_id_curr)
    WHERE legacy_pd IS NOT NULL
)
SELECT feature, count(value) AS applicants,
       avg(value) FILTER (target = 1) AS mean_if_default, avg(value) FILTER (target = 0) AS mean_if_repaid,
       nullif(corr(value, legacy_pd), 'NaN') AS corr_with_pd, nullif(corr(value, target), 'NaN') AS corr_with_target
FROM derived UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target, legacy_pd))))
GROUP BY feature
"""

ARREARS_ROLL_RATES = """
WITH stages AS (
    SELECT 'bureau' AS history, sk_id_bureau AS loan, months_balance, max(status)::BIGINT AS stage
    FROM stg_bureau_balance WHERE status IN ('0', '1', '2', '3', '4', '5') GROUP BY ALL
    UNION ALL
    SELECT 'pos', sk_id_prev, months_balance, least(greatest(ceil(max(sk_dpd) / 30), 0), 5)::BIGINT
    FROM stg_pos_cash_balance WHERE sk_dpd IS NOT NULL GROUP BY ALL
)
SELECT history, earlier.stage AS from_stage, later.stage AS to_stage, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY history, earlier.stage) AS roll_rate
FROM stages earlier JOIN stages later USING (history, loan)
WHERE later.months_balance = earlier.months_balance + 1
GROUP BY history, earlier.stage, later.stage
"""

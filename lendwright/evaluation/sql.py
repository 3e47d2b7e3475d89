"""The evaluation queries stated plainly in DuckDB SQL, mostly by brute force. Tests compare the jobs with these."""

OUTCOMES = """
SELECT applications.*, legacy_pd AS pd
FROM stg_application_train applications JOIN legacy_scorecard USING (sk_id_curr)
WHERE legacy_pd IS NOT NULL
"""

_PAIR_CONCORDANCE = "CASE WHEN bad.pd > good.pd THEN 1 WHEN bad.pd = good.pd THEN 0.5 ELSE 0 END::DOUBLE"

ROC_AUC = f"""
WITH scored AS ({OUTCOMES})
SELECT count(*) FILTER (target = 1) AS defaults,
       count(*) FILTER (target = 0) AS non_defaults,
       (SELECT avg({_PAIR_CONCORDANCE}) FROM scored bad JOIN scored good ON bad.target > good.target) AS auc
FROM scored
"""

ROC_CURVE = f"""
SELECT DISTINCT
       pd AS cutoff,
       (sum(target) OVER flagged)::BIGINT AS true_positives,
       (sum(1 - target) OVER flagged)::BIGINT AS false_positives,
       sum(target) OVER flagged / nullif(sum(target) OVER (), 0) AS recall,
       sum(1 - target) OVER flagged / nullif(sum(1 - target) OVER (), 0) AS false_positive_rate,
       avg(target) OVER flagged AS precision
FROM ({OUTCOMES})
WINDOW flagged AS (ORDER BY pd DESC)
"""

HIGH_RECALL_CUTOFF = f"""
WITH scored AS ({OUTCOMES})
SELECT goal::BIGINT AS recall_goal_percent, cutoff, true_positives + false_positives AS flagged,
       flagged / (SELECT count(*) FROM scored) AS flagged_share, recall, precision
FROM ({ROC_CURVE})
JOIN (VALUES (50), (60), (70), (80), (90), (95), (99)) goals(goal)
  ON true_positives > 0 AND 100 * true_positives >= goal * (SELECT sum(target) FROM scored)
QUALIFY row_number() OVER (PARTITION BY goal ORDER BY cutoff DESC) = 1
"""

SCORE_QUALITY_BY_GROUP = f"""
WITH members AS (
    SELECT unnest(['segment', 'branch', 'gender', 'education']) AS dimension,
           unnest([segment, branch, gender, education]) AS group_value, target, pd
    FROM ({OUTCOMES})
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY dimension, group_value ORDER BY pd)
              + (count(*) OVER (PARTITION BY dimension, group_value, pd) - 1) / 2 AS mean_rank
    FROM members
)
SELECT dimension, group_value, count(*) AS applicants, sum(target)::BIGINT AS defaults,
       (sum(mean_rank * target) - defaults * (defaults + 1) / 2) / nullif(defaults * (applicants - defaults), 0) AS auc,
       coalesce(count(*) FILTER (target = 1 AND pd >= 0.5) / nullif(defaults, 0), 0) AS recall
FROM ranked
GROUP BY dimension, group_value
"""

PREDICTED_DEFAULTS = f"SELECT sk_id_curr, target, pd AS pd_default, (pd >= 0.5)::BIGINT AS predicted FROM ({OUTCOMES})"

CONFUSION_MATRIX = f"""
SELECT target::BIGINT AS target, predicted::BIGINT AS predicted, count(sk_id_curr) AS applicants
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(target, predicted)
LEFT JOIN ({PREDICTED_DEFAULTS}) USING (target, predicted)
GROUP BY ALL
"""

DEFAULT_RECALL = f"""
SELECT count(*) AS defaults, count(*) FILTER (predicted = 1) AS flagged_defaults, coalesce(avg(predicted), 0) AS recall
FROM ({PREDICTED_DEFAULTS})
WHERE target = 1
"""

CLASSIFICATION_REPORT = f"""
WITH decided AS ({PREDICTED_DEFAULTS}), classes AS (
    SELECT class::VARCHAR AS report_row,
           coalesce((SELECT avg((target = class)::INTEGER) FROM decided WHERE predicted = class), 0) AS precision,
           coalesce((SELECT avg((predicted = class)::INTEGER) FROM decided WHERE target = class), 0) AS recall,
           (SELECT count(*) FROM decided WHERE target = class) AS support
    FROM (VALUES (0), (1)) labels(class)
), rated AS (
    SELECT report_row, precision, recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support
    FROM classes
)
SELECT * FROM rated
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce(avg((target = predicted)::INTEGER), 0), count(*) FROM decided
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM rated
UNION ALL
SELECT 'weighted avg', sum(precision * support) / greatest(sum(support), 1),
       sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
       sum(support)::BIGINT
FROM rated
"""

THRESHOLD_SWEEP = f"""
SELECT cutoff_percent,
       count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (NOT is_flagged) AS approved,
       coalesce(avg(is_flagged::INTEGER) FILTER (target = 1), 0) AS recall,
       avg(target) FILTER (NOT is_flagged) AS approved_default_rate,
       coalesce(sum(amt_credit) FILTER (NOT is_flagged), 0) AS approved_exposure,
       coalesce(sum(pd * 0.45 * amt_credit) FILTER (NOT is_flagged), 0) AS approved_expected_loss
FROM (
    SELECT *, pd >= cutoff_percent / 100 AS is_flagged
    FROM range(101) cutoffs(cutoff_percent) LEFT JOIN ({OUTCOMES}) ON true
)
GROUP BY cutoff_percent
"""

CALIBRATION_BY_DECILE = f"""
SELECT decile, count(*) AS applicants, min(pd) AS min_pd, max(pd) AS max_pd, avg(pd) AS mean_pd,
       avg(target) AS default_rate,
       coalesce(sum(pd * 0.45 * amt_credit), 0) AS total_expected_loss,
       coalesce(sum(0.45 * amt_credit) FILTER (target = 1), 0) AS total_observed_loss
FROM (
    SELECT *, 10 * (row_number() OVER (ORDER BY pd, sk_id_curr) - 1) // count(*) OVER () + 1 AS decile
    FROM ({OUTCOMES})
)
GROUP BY decile
"""

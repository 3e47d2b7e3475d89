"""DuckDB reference queries for the warehouse jobs. Tests compare the Spark output against these."""

from lendwright.portfolio import sql as portfolio
from lendwright.schemas import BUREAU_LOANS, CORE_COLUMNS, DELIVERY_FILES
from lendwright.sources.sql import (
    PARSED_LINES,
    build_accepted_rows_sql,
    build_parsed_lines_sql,
)


def _build_load_report_sql(partition_by: str) -> str:
    return f"""
WITH {PARSED_LINES}, loads AS (
    SELECT delivery, file_name, 'stg_' || lower(file_name[:-5]) AS table_name,
           if(file_id IS NULL, 'skipped', 'loaded') AS status,
           count(line_id) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
    FROM (SELECT DISTINCT delivery, unnest({list(DELIVERY_FILES)}) AS file_name FROM csv_files)
    LEFT JOIN csv_files USING (delivery, file_name)
    LEFT JOIN verdicts USING (delivery, file_name)
    GROUP BY delivery, file_name, file_id
)
SELECT *, last_value(if(status = 'loaded', rows_loaded, NULL) IGNORE NULLS)
          OVER (PARTITION BY {partition_by} ORDER BY delivery) AS table_rows
FROM loads
"""


LOAD_REPORT = _build_load_report_sql("file_name")
SEPARATE_LOAD_REPORTS = _build_load_report_sql("delivery, file_name")

STAGED_COLUMNS = f"""
WITH {build_parsed_lines_sql(CORE_COLUMNS)}, accepted AS (
    SELECT file_id, name, field, kind FROM cells WHERE line_id IN (SELECT line_id FROM verdicts WHERE reason IS NULL)
)
SELECT 'stg_' || lower(file_name[:-5]) AS table_name, name AS column_name,
       CASE WHEN declared_type IS NOT NULL THEN declared_type
            WHEN bool_or(kind = 'text') THEN 'string'
            WHEN bool_or(kind = 'integer') AND NOT bool_or(kind = 'decimal') THEN 'bigint'
            ELSE 'double' END AS stored_type,
       count(field) AS filled_rows,
       if(stored_type = 'string', NULL, avg(try_cast(field AS DOUBLE))) AS mean_value,
       CASE WHEN file_name <> 'application_train.csv' OR name IN ('sk_id_curr', 'target') THEN NULL
            WHEN stored_type = 'string' THEN count(DISTINCT field)
            ELSE least(filled_rows, 1) END AS model_inputs
FROM columns LEFT JOIN accepted USING (file_id, name)
WHERE file_name IN {tuple(DELIVERY_FILES)}
  AND file_id IN (SELECT max_by(file_id, delivery) FROM csv_files GROUP BY file_name)
GROUP BY file_name, name, declared_type
"""

_LATEST_BUREAU_FILE_FILTER = "file_id = (SELECT max_by(file_id, delivery) FROM csv_files WHERE file_name = 'bureau.csv')"
STAGED_BUREAU_LOANS = f"""
SELECT * EXCLUDE (line_id, delivery, file_name) FROM ({build_accepted_rows_sql(BUREAU_LOANS, _LATEST_BUREAU_FILE_FILTER)})
"""

SCORECARD_SUBMISSION = """
SELECT sk_id_curr, legacy_pd AS target FROM stg_application_test LEFT JOIN legacy_scorecard USING (sk_id_curr)
"""

PUBLISHED_TOTALS = f"""
WITH controls AS (
    SELECT 'features_master_train' AS output_name, amt_credit AS control FROM stg_application_train
    UNION ALL
    SELECT 'scores_' || dataset, expected_loss FROM ({portfolio.RISK_BUCKET_AND_EXPECTED_LOSS})
    UNION ALL
    SELECT 'submission_auc.csv', target FROM ({SCORECARD_SUBMISSION})
), outputs(output_name, width) AS (
    VALUES ('features_master_train', 71), ('scores_train', 4), ('scores_test', 4), ('submission_auc.csv', 2)
)
SELECT output_name, count(controls.output_name) AS output_rows, width::BIGINT AS output_columns,
       count(control) AS control_values, coalesce(sum(control), 0) AS control_total
FROM outputs LEFT JOIN controls USING (output_name)
GROUP BY output_name, width
"""

SCORECARD_RISK = f"""
SELECT sk_id_curr, occupation, amt_credit, pd_default, risk_bucket, expected_loss FROM ({portfolio.PORTFOLIO})
"""


def _build_report_totals_sql(
    name: str, report_sql: str, row_filter: str = "true"
) -> str:
    return f"""
SELECT '{name}' AS report, count(*) AS report_rows,
       coalesce(sum(applicants) FILTER ({row_filter}), 0)::BIGINT AS applicants,
       coalesce(sum(total_expected_loss) FILTER ({row_filter}), 0) AS total_expected_loss
FROM ({report_sql})
"""


REPORT_TOTALS = "UNION ALL".join(
    [
        _build_report_totals_sql("pd_distribution", portfolio.PD_DISTRIBUTION),
        _build_report_totals_sql("risk_bucket_summary", portfolio.RISK_BUCKET_SUMMARY),
        _build_report_totals_sql(
            "expected_loss_by_group", portfolio.EXPECTED_LOSS_BY_GROUP
        ),
        _build_report_totals_sql("income_vs_credit", portfolio.INCOME_VS_CREDIT),
        _build_report_totals_sql(
            "risk_segmentation", portfolio.RISK_SEGMENTATION, "rolled_up = 0"
        ),
    ]
)

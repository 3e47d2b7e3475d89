"""DuckDB SQL reference implementations of the data-quality reports. Tests compare the Spark jobs against these."""

from lendwright.features.sql import LABELLED_FEATURE_TABLE
from lendwright.schemas import APPLICANT_ID, NEW_APPLICATIONS, TABLE_COLUMNS

_APPLICANTS = """(
    SELECT 'train' AS dataset, sk_id_curr, target FROM stg_application_train
    UNION ALL
    SELECT 'test', sk_id_curr, NULL FROM stg_application_test
)"""


def _build_key_integrity_sql(table: str, key: str, parent: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count(*) - count(id) AS null_key_rows,
       count(id) FILTER (parents = 0) AS orphan_rows,
       count(DISTINCT id) FILTER (parents = 0) AS orphan_keys,
       count(id) FILTER (parents > 1) AS multiplied_rows,
       coalesce(max(rows_of_key), 0) AS largest_key_rows
FROM (
    SELECT {key} AS id, count({key}) OVER (PARTITION BY {key}) AS rows_of_key,
           (SELECT count(*) FROM {parent} parent WHERE parent.{key} = child.{key}) AS parents
    FROM {table} child
)
"""


KEY_INTEGRITY_REPORT = "UNION ALL".join(
    [
        _build_key_integrity_sql("stg_bureau", "sk_id_curr", _APPLICANTS),
        _build_key_integrity_sql("stg_previous_application", "sk_id_curr", _APPLICANTS),
        _build_key_integrity_sql("stg_bureau_balance", "sk_id_bureau", "stg_bureau"),
        _build_key_integrity_sql(
            "stg_installments_payments", "sk_id_prev", "stg_previous_application"
        ),
        _build_key_integrity_sql(
            "stg_pos_cash_balance", "sk_id_prev", "stg_previous_application"
        ),
        _build_key_integrity_sql(
            "stg_credit_card_balance", "sk_id_prev", "stg_previous_application"
        ),
    ]
)


def _build_duplicate_months_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {key} AS loan_id, months_balance, count(*) AS reports,
       count(DISTINCT whole_row) AS versions
FROM {table} whole_row
WHERE {key} IS NOT NULL AND months_balance IS NOT NULL
GROUP BY {key}, months_balance
HAVING count(*) > 1
"""


REPEATED_LOAN_MONTHS = "UNION ALL".join(
    [
        _build_duplicate_months_sql("stg_bureau_balance", "sk_id_bureau"),
        _build_duplicate_months_sql("stg_pos_cash_balance", "sk_id_prev"),
        _build_duplicate_months_sql("stg_credit_card_balance", "sk_id_prev"),
    ]
)


def _build_exists_sql(from_clause: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM {from_clause} WHERE sk_id_curr = applicant.sk_id_curr)"
    )


HISTORY_COVERAGE = f"""
SELECT dataset, has_bureau, has_bureau_months, has_previous, has_installments, has_pos, has_cards,
       count(*) AS applicants, count(*) / any_value(dataset_size) AS applicant_share, avg(target) AS default_rate
FROM (
    SELECT dataset, target, count(*) OVER (PARTITION BY dataset) AS dataset_size,
           {_build_exists_sql("stg_bureau")} AS has_bureau,
           {_build_exists_sql("stg_bureau JOIN stg_bureau_balance USING (sk_id_bureau)")} AS has_bureau_months,
           {_build_exists_sql("stg_previous_application")} AS has_previous,
           {_build_exists_sql("stg_previous_application JOIN stg_installments_payments USING (sk_id_prev)")}
               AS has_installments,
           {_build_exists_sql("stg_previous_application JOIN stg_pos_cash_balance USING (sk_id_prev)")} AS has_pos,
           {_build_exists_sql("stg_previous_application JOIN stg_credit_card_balance USING (sk_id_prev)")} AS has_cards
    FROM {_APPLICANTS} applicant
)
GROUP BY ALL
"""

_CATEGORICAL_COLUMNS = "segment, branch, gender, education, occupation"

FEATURE_TABLE_PROFILE = f"""
WITH features AS MATERIALIZED ({LABELLED_FEATURE_TABLE}), numbers AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (sk_id_curr, {_CATEGORICAL_COLUMNS}))::DOUBLE FROM features)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), texts AS (
    SELECT * FROM (SELECT {_CATEGORICAL_COLUMNS} FROM features) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, if(column_name = 'target', 'label', 'numeric') AS column_role, count(value) AS filled_rows,
       count(*) - count(value) AS null_rows, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, NULL::BIGINT AS categories
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, 'categorical', count(value), count(*) - count(value), NULL, NULL, NULL, count(DISTINCT value)
FROM texts GROUP BY column_name
UNION ALL
SELECT 'sk_id_curr', 'id', count(sk_id_curr), count(*) - count(sk_id_curr), NULL, NULL, NULL, NULL FROM features
"""


def _build_input_check_sql(name: str, dtype: str) -> str:
    def exists_in_training(operator: str) -> str:
        return f"EXISTS (SELECT 1 FROM stg_application_train seen WHERE seen.{name} {operator} fresh.{name})"

    is_seen = (
        exists_in_training("=")
        if dtype == "string"
        else f"{exists_in_training('<=')} AND {exists_in_training('>=')}"
    )
    return f"""
SELECT '{name}' AS column_name,
       (SELECT avg(({name} IS NULL)::INTEGER) FROM stg_application_train) AS train_null_share,
       avg(({name} IS NULL)::INTEGER) AS test_null_share,
       count({name}) FILTER (NOT is_seen) AS unseen_rows, count(DISTINCT {name}) FILTER (NOT is_seen) AS unseen_values
FROM (SELECT {name}, {is_seen} AS is_seen FROM stg_application_test fresh)
"""


SCORING_INPUT_CHECK = "UNION ALL".join(
    _build_input_check_sql(name, dtype)
    for name, dtype in TABLE_COLUMNS[NEW_APPLICATIONS].items()
    if name != APPLICANT_ID
)

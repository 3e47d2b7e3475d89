"""DuckDB SQL reference queries for the model's preprocessing. Tests compare the Spark jobs against these."""

from lendwright.features.sql import LABELLED_FEATURE_TABLE, NEW_FEATURE_TABLE
from lendwright.schemas import APPLICANT_ID, NEW_APPLICATIONS, TABLE_COLUMNS

_INPUT_TYPES = {
    name: dtype
    for name, dtype in TABLE_COLUMNS[NEW_APPLICATIONS].items()
    if name != APPLICANT_ID
}
_NUMERIC_COLUMNS = [name for name, dtype in _INPUT_TYPES.items() if dtype != "string"]
_CATEGORICAL_COLUMNS = [
    name for name, dtype in _INPUT_TYPES.items() if dtype == "string"
]

_APPLICATIONS = """(
    SELECT 'train' AS dataset, * FROM stg_application_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM stg_application_test
)"""

LABEL_AND_INPUTS = "SELECT target::INTEGER AS label, * EXCLUDE (sk_id_curr, target) FROM stg_application_train"

INPUTS_BY_TYPE = f"""
SELECT sk_id_curr, [{", ".join(_NUMERIC_COLUMNS)}]::DOUBLE[] AS numeric_inputs, [{", ".join(_CATEGORICAL_COLUMNS)}] AS categorical_inputs
FROM stg_application_train
"""

ALIGNED_NEW_APPLICATIONS = "SELECT sk_id_curr, NULL::BIGINT AS target, * EXCLUDE (sk_id_curr) FROM stg_application_test"

BALANCED_CLASS_WEIGHTS = """
SELECT sk_id_curr, target,
       count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS class_weight
FROM stg_application_train
"""


def _build_imputation_sql(fill_queries: dict[str, str]) -> str:
    columns = (
        f"if(({query}) IS NULL, NULL, coalesce({name}, ({query}))) AS {name}"
        for name, query in fill_queries.items()
    )
    return f"SELECT dataset, sk_id_curr, {', '.join(columns)} FROM {_APPLICATIONS}"


MEDIAN_IMPUTED = _build_imputation_sql(
    {
        name: f"SELECT median({name}::DOUBLE) FROM stg_application_train"
        for name in _NUMERIC_COLUMNS
    }
)
MODE_IMPUTED = _build_imputation_sql(
    {
        name: f"SELECT {name} FROM stg_application_train GROUP BY {name} ORDER BY count({name}) DESC, {name} LIMIT 1"
        for name in _CATEGORICAL_COLUMNS
    }
)

ONE_HOT_SLOTS = f"""
WITH cells AS (
    SELECT dataset, sk_id_curr, unnest(range({len(_CATEGORICAL_COLUMNS)})) AS place, unnest([{", ".join(_CATEGORICAL_COLUMNS)}]) AS value
    FROM {_APPLICATIONS}
), slots AS (
    SELECT *, row_number() OVER (ORDER BY place, value NULLS LAST) - 1 AS slot
    FROM (SELECT DISTINCT place, value FROM cells WHERE dataset = 'train')
)
SELECT dataset, sk_id_curr, (SELECT count(*) FROM slots) AS slot_count,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM cells LEFT JOIN slots ON cells.place = slots.place AND cells.value IS NOT DISTINCT FROM slots.value
GROUP BY dataset, sk_id_curr
"""

ASSEMBLED_FEATURES = f"""
WITH applicants AS MATERIALIZED (
    SELECT dataset, sk_id_curr, [{", ".join(_CATEGORICAL_COLUMNS)}] AS texts,
           [*COLUMNS(* EXCLUDE (dataset, sk_id_curr, target, {", ".join(_CATEGORICAL_COLUMNS)}))]::DOUBLE[] AS numbers
    FROM (
        SELECT 'train' AS dataset, * FROM ({LABELLED_FEATURE_TABLE})
        UNION ALL BY NAME
        SELECT 'test' AS dataset, * FROM ({NEW_FEATURE_TABLE})
    )
), numbers AS (
    SELECT *, median(value) FILTER (dataset = 'train') OVER (PARTITION BY place) AS fill
    FROM (
        SELECT dataset, sk_id_curr, generate_subscripts(numbers, 1) AS place, unnest(numbers) AS value FROM applicants
    )
), texts AS (
    SELECT dataset, sk_id_curr, generate_subscripts(texts, 1) AS place, unnest(texts) AS value FROM applicants
), categories AS (
    SELECT place, value AS category, first(value) OVER (PARTITION BY place ORDER BY count(*) DESC, value) AS fill
    FROM texts WHERE dataset = 'train' AND value IS NOT NULL GROUP BY place, value
)
SELECT dataset, sk_id_curr, list(entry ORDER BY part, place, category) AS features
FROM (
    SELECT dataset, sk_id_curr, 1 AS part, place, NULL AS category, coalesce(value, fill) AS entry
    FROM numbers WHERE fill IS NOT NULL
    UNION ALL
    SELECT dataset, sk_id_curr, 2, place, category, (coalesce(value, fill) = category)::DOUBLE
    FROM texts JOIN categories USING (place)
)
GROUP BY dataset, sk_id_curr
"""

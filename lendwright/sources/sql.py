"""DuckDB reference SQL for the CSV parsing rules and delivery queries. Tests compare the Spark jobs against it."""

from collections.abc import Mapping

from lendwright.schemas import DELIVERY_FILES, LABELLED_APPLICATIONS, TABLE_COLUMNS

WHOLE_APPLICATION_TABLE = "SELECT * FROM stg_application_train"
LOAN_OWNERS = "SELECT sk_id_prev, sk_id_curr FROM stg_previous_application"


def build_parsed_lines_sql(table_schemas: Mapping[str, Mapping[str, str]]) -> str:
    """Build the CSV parsing CTEs: ``columns`` per file, ``cells`` per line and column, and ``verdicts`` per line."""
    declared_types_sql = ", ".join(
        f"('{file_name}', '{name}', '{dtype}')"
        for file_name, table in DELIVERY_FILES.items()
        for name, dtype in table_schemas[table].items()
    )
    return f"""
columns AS (
    SELECT * FROM (
        SELECT file_id, delivery, file_name, len(header) AS width, unnest(header) AS column_name,
               generate_subscripts(header, 1) AS column_number, lower(column_name) AS name
        FROM (SELECT *, string_split(header_line, ',') AS header FROM csv_files)
    )
    LEFT JOIN (VALUES {declared_types_sql}) declared(file_name, name, declared_type) USING (file_name, name)
), raw_cells AS (
    SELECT line_id, columns.*, len(fields) > width AS has_extra, fields[column_number] AS raw,
           if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw) AS unquoted
    FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields FROM csv_lines)
    JOIN columns USING (file_id)
    WHERE line_text <> ''
), cells AS (
    SELECT *, if(unquoted IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, unquoted) AS field,
           CASE WHEN field IS NULL THEN 'missing'
                WHEN regexp_full_match(field, '-?[0-9]{{1,18}}') THEN 'integer'
                WHEN regexp_full_match(field, '-?[0-9]{{1,18}}([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN 'decimal'
                ELSE 'text' END AS kind
    FROM raw_cells
), verdicts AS (
    SELECT line_id, delivery, file_name,
           min_by(column_name, column_number) FILTER (
               NOT has_extra AND (kind = 'text' AND declared_type <> 'string'
                                  OR kind = 'decimal' AND declared_type = 'bigint')
           ) AS bad_column,
           CASE WHEN has_extra THEN 'extra_fields' WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
    FROM cells
    WHERE file_name IN {tuple(DELIVERY_FILES)}
    GROUP BY line_id, delivery, file_name, has_extra
)
"""


PARSED_LINES = build_parsed_lines_sql(TABLE_COLUMNS)


def build_accepted_rows_sql(table: str, condition: str) -> str:
    """Build a query for accepted lines matching ``condition``, with lineage and the declared columns of ``table``."""
    columns_sql = ", ".join(
        f"(max(field) FILTER (name = '{name}'))::{dtype} AS {name}"
        for name, dtype in TABLE_COLUMNS[table].items()
    )
    return f"""
WITH {PARSED_LINES}
SELECT line_id, delivery, file_name, {columns_sql}
FROM cells
WHERE line_id IN (SELECT line_id FROM verdicts WHERE reason IS NULL) AND {condition}
GROUP BY line_id, delivery, file_name
"""


DELIVERED_APPLICATIONS = f"""
SELECT * EXCLUDE (line_id)
FROM ({build_accepted_rows_sql(LABELLED_APPLICATIONS, "file_name IN ('application_train.csv', 'application_test.csv')")})
"""

CSV_TYPE_INFERENCE = f"""
WITH {PARSED_LINES}
SELECT file_id, column_number, column_name,
       count(*) FILTER (kind = 'missing') AS missing_fields, count(*) FILTER (kind = 'integer') AS integer_fields,
       count(*) FILTER (kind = 'decimal') AS decimal_fields, count(*) FILTER (kind = 'text') AS text_fields,
       CASE WHEN text_fields > 0 THEN 'string' WHEN integer_fields > 0 AND decimal_fields = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM columns
LEFT JOIN (SELECT file_id, column_number, kind FROM cells WHERE NOT has_extra) USING (file_id, column_number)
GROUP BY file_id, column_number, column_name
"""

CSV_REJECTED_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, delivery, file_name, reason, bad_column, line_text
FROM verdicts JOIN csv_lines USING (line_id)
WHERE reason IS NOT NULL
"""

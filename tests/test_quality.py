import math
from collections import Counter

import numpy as np
import pytest

from lendwright import schemas
from lendwright.features.master import build_combined_feature_table
from lendwright.operators.joins import has_hot_key
from lendwright.quality import keys, queries, sql
from lendwright.sources.tables import DataFrameTables, ParquetFolder
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    query_name,
    rows_of,
    write_input_tables,
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.key_integrity_report, sql.KEY_INTEGRITY_REPORT),
        (queries.repeated_loan_months, sql.REPEATED_LOAN_MONTHS),
        (queries.history_coverage, sql.HISTORY_COVERAGE),
        (queries.feature_table_profile, sql.FEATURE_TABLE_PROFILE),
        (queries.scoring_input_check, sql.SCORING_INPUT_CHECK),
    ],
    ids=query_name,
)
def test_matches_sql(spark, folder, query, statement):
    assert_matches_sql(query, statement, spark, folder)


def test_reports_duplicate_null_and_orphan_keys(spark, tmp_path):
    months = [
        (1, -1, "0"),
        (1, -1, "0"),
        (1, -1, None),
        (2, -1, "C"),
        (9, -1, "C"),
        (9, -2, "C"),
        (None, -1, "C"),
    ]
    loans = [(1, 7), (1, 8), (2, 7), (None, 7)]
    folder = write_input_tables(
        tmp_path, {schemas.BUREAU_LOANS: loans, schemas.BUREAU_MONTHS: months}
    )
    report = {
        row[0]: row[2:] for row in rows_of(queries.key_integrity_report(spark, folder))
    }
    assert report[schemas.BUREAU_MONTHS] == (7, 1, 1, 2, 1, 3, 3)
    assert report[schemas.PAYMENTS] == (0,) * 7
    assert rows_of(queries.repeated_loan_months(spark, folder)) == [
        (schemas.BUREAU_MONTHS, 1, -1, 3, 2)
    ]


@pytest.fixture(scope="module")
def skewed_folder(tmp_path_factory) -> str:
    """Write synthetic history tables with hot keys (loan 1 and NULL), duplicates, conflicts, NULLs and signed zeros."""
    loan_ids = [1] * 400 + [None] * 300 + [*range(2, 12)] * 7 + [12]
    months = (-1, -2, None)
    statuses = ("C", "c", "C ", "", None)
    amounts = (0.0, -0.0, None, 2.5)
    rows = [
        (loan_id, months[i % 3], statuses[i % 5], amounts[i // 3 % 4])
        for i, loan_id in enumerate(loan_ids)
    ]
    parent_rows = [
        (1, 7),
        (2, 7),
        (2, 7),
        (3, 7),
        (3, 8),
        (4, None),
        (None, 7),
        (None, None),
        *[(99, 7)] * 200,
    ]
    tables = {
        schemas.LABELLED_APPLICATIONS: [(7, 0)],
        schemas.BUREAU_LOANS: parent_rows,
        schemas.PREVIOUS_APPLICATIONS: parent_rows[1:],
        schemas.BUREAU_MONTHS: [
            (loan_id, month, status) for loan_id, month, status, _ in rows
        ],
        schemas.POS_MONTHS: [
            (loan_id, month) for loan_id, month, _, _ in rows if loan_id != 1
        ],
        schemas.CARD_MONTHS: [
            (loan_id, month, amount) for loan_id, month, _, amount in rows
        ],
        schemas.PAYMENTS: [
            (loan_id, 1, month, month, amount) for loan_id, month, _, amount in rows
        ],
    }
    return write_input_tables(tmp_path_factory.mktemp("skewed"), tables)


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.key_integrity_report, sql.KEY_INTEGRITY_REPORT),
        (queries.repeated_loan_months, sql.REPEATED_LOAN_MONTHS),
    ],
    ids=query_name,
)
def test_hot_and_null_keys_match_sql(
    spark, skewed_folder, request, query, statement, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    assert_matches_sql(query, statement, spark, skewed_folder)


def test_key_integrity_shuffles_each_history_table_once(spark, tmp_path):
    folder = write_input_tables(tmp_path, dict.fromkeys(keys.FOREIGN_KEYS, [(1, 1)]))
    plan = get_physical_plan(queries.key_integrity_report(spark, folder))
    assert plan.count("Exchange hashpartitioning") == len(keys.FOREIGN_KEYS)


def test_duplicate_month_check_shuffles_each_history_table_once(spark, tmp_path):
    folder = write_input_tables(tmp_path, dict.fromkeys(keys.MONTHLY_TABLES, [(1, -1)]))
    plan = get_physical_plan(queries.repeated_loan_months(spark, folder))
    assert plan.count("Exchange") == len(keys.MONTHLY_TABLES)


def test_has_hot_key_flags_only_hot_and_null_keys(spark, skewed_folder, as_if_large):
    months_df = ParquetFolder(spark, skewed_folder).read(schemas.BUREAU_MONTHS)
    is_hot = has_hot_key(months_df, schemas.BUREAU_LOAN_ID)
    assert {row[0] for row in months_df.filter(is_hot).collect()} == {1, None}
    assert {row[0] for row in months_df.filter(~is_hot).collect()} == set(range(2, 13))


@pytest.mark.parametrize(
    "name, value",
    [("versions", "id % 2"), ("a.b", "array(id % 2)"), ("tags", "map(1, id % 2)")],
)
def test_undeclared_columns_distinguish_row_versions(spark, empty_folder, name, value):
    dfs = {
        table: ParquetFolder(spark, empty_folder).read(table)
        for table in schemas.DELIVERY_FILES.values()
    }
    columns = (
        "1 AS sk_id_bureau",
        "-1 AS months_balance",
        "'C' AS status",
        f"{value} AS `{name}`",
    )
    tables = DataFrameTables(
        spark, dfs | {schemas.BUREAU_MONTHS: spark.range(3).selectExpr(*columns)}
    )
    report = {row[0]: row[2:] for row in rows_of(keys.check_key_integrity(tables))}
    assert report[schemas.BUREAU_MONTHS] == (3, 1, 0, 3, 1, 0, 3)
    assert rows_of(keys.find_duplicate_loan_months(tables)) == [
        (schemas.BUREAU_MONTHS, 1, -1, 3, 2)
    ]


def test_profile_lists_every_column_for_empty_input(spark, empty_folder):
    profile = queries.feature_table_profile(spark, empty_folder).collect()
    assert [(row.filled_rows, row.null_rows) for row in profile] == [(0, 0)] * 71
    assert_matches_sql(
        queries.scoring_input_check, sql.SCORING_INPUT_CHECK, spark, empty_folder
    )


def compute_expected_divergence(
    sample_a: list, sample_b: list, reference_values: list
) -> float:
    if not any(isinstance(value, str) for value in sample_a + sample_b):
        sorted_values = sorted(value for value in reference_values if value is not None)
        edges = {
            sorted_values[math.ceil(len(sorted_values) * decile / 10) - 1]
            for decile in range(1, 10)
            if sorted_values
        }
        sample_a, sample_b = (
            [
                None if value is None else sum(edge < value for edge in edges)
                for value in sample
            ]
            for sample in (sample_a, sample_b)
        )
    bins = list({*sample_a, *sample_b})
    p, q = (
        np.array([counts[bin_id] + 0.5 for bin_id in bins])
        for counts in (Counter(sample_a), Counter(sample_b))
    )
    p, q = p / p.sum(), q / q.sum()
    return float(np.sum((p - q) * np.log(p / q)))


def test_psi_and_information_value_match_reference_implementation(spark, odd_folder):
    rows = build_combined_feature_table(ParquetFolder(spark, odd_folder)).collect()

    def get_values(feature: str, *targets: int | None) -> list:
        return [row[feature] for row in rows if row.target in targets]

    psi = {
        row.feature: row.psi
        for row in queries.feature_drift(spark, odd_folder).collect()
    }
    iv = {
        row[0]: row.information_value
        for row in queries.feature_information_value(spark, odd_folder).collect()
    }
    assert len(psi) == len(iv) == 69
    for feature in psi:
        labelled = get_values(feature, 0, 1)
        assert psi[feature] == pytest.approx(
            compute_expected_divergence(labelled, get_values(feature, None), labelled)
        )
        assert iv[feature] == pytest.approx(
            compute_expected_divergence(
                get_values(feature, 1), get_values(feature, 0), labelled
            )
        )


def test_detects_drift_in_guarantor_income_but_not_in_gender(spark, sample_folder):
    drift = dict(
        queries.feature_drift(spark, sample_folder).select("feature", "drift").collect()
    )
    assert (drift["guarantor_income"], drift["gender"]) == ("changed", "stable")

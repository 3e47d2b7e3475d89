from lendwright.llm import queries, sql
from lendwright.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql


def test_report_matches_sql(spark, sample_folder):
    report_df = queries.exact_duplicates(spark, sample_folder)
    assert_same_rows(report_df, run_sql(sql.EXACT_DUPLICATES, sample_folder))
    assert not any(
        keyword in get_physical_plan(report_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_cases_and_skewed_group_match_sql(spark, tmp_path, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "one  ",
        "one \n",
        *["same"] * 300,
        *EDGE_CASE_TEXTS,
    ]
    folder = write_tables(
        tmp_path,
        documents=with_conflicting_columns(
            create_corpus_df(spark, enumerate(texts, -5))
        ),
    )
    assert_same_rows(
        queries.exact_duplicates(spark, folder), run_sql(sql.EXACT_DUPLICATES, folder)
    )


def test_deduplication_keeps_one_complete_row_per_text(spark):
    rows = [
        (3, "a  b"),
        (2, "a\nb"),
        (None, "a b"),
        (5, "twice"),
        (5, "twice"),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(result := deduplicated_df.collect())
    assert_same_rows(
        [row[:2] for row in result],
        [(2, "a\nb"), (5, "twice"), (None, "alone"), (7, None)],
    )


def test_report_includes_null_and_duplicate_ids(spark):
    report_df = find_exact_duplicates(
        create_corpus_df(spark, [(None, "a"), (4, "a"), (4, "a"), (None, "b")])
    ).drop("text_sha256")
    assert_same_rows(
        report_df,
        [(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True), (None, None, 1, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).count() == 0

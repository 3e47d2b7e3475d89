"""Tests for staging CSV deliveries. All files, including their malformed lines, are synthetic."""

import csv
import gzip
from itertools import permutations, product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lendwright import schemas
from lendwright.functions.csv_fields import (
    MISSING_MARKERS,
    validate_lines,
    build_fast_path_pattern,
    split_fields,
)
from lendwright.operators.frames import create_small_dataframe
from lendwright.plans import staging
from lendwright.plans import queries as jobs
from lendwright.plans import sql as jobs_sql
from lendwright.plans.staging import (
    UNDECLARED_AS_STRING,
    Typing,
    stage_delivery,
    stage_file,
)
from lendwright.sources import queries, sql
from lendwright.sources.archive import Archive
from lendwright.sources.csv_files import read_csv
from lendwright.sources.quarantine import get_quarantine_table_name
from lendwright.sources.tables import ParquetFolder
from tests.odd_tables import BAD_NUMBERS, build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    query_name,
    rows_of,
    write_input_tables,
)

HEADER = "SK_ID_BUREAU,MONTHS_BALANCE,STATUS"


def write_delivery(folder: Path, **files: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.labelled_applications, sql.WHOLE_APPLICATION_TABLE),
        (queries.loan_owners, sql.LOAN_OWNERS),
        (queries.delivered_applications, sql.DELIVERED_APPLICATIONS),
        (queries.csv_type_inference, sql.CSV_TYPE_INFERENCE),
        (queries.csv_rejected_lines, sql.CSV_REJECTED_LINES),
        (jobs.stage_csv_files, jobs_sql.LOAD_REPORT),
        (jobs.stage_each_delivery_alone, jobs_sql.SEPARATE_LOAD_REPORTS),
        (jobs.stage_open_schema, jobs_sql.STAGED_COLUMNS),
        (jobs.staged_bureau_loans, jobs_sql.STAGED_BUREAU_LOANS),
    ],
    ids=query_name,
)
def test_matches_sql(spark, folder, query, statement):
    assert_matches_sql(query, statement, spark, folder)


def test_loan_owners_reads_only_key_columns(spark, sample_folder):
    assert "struct<sk_id_prev:bigint,sk_id_curr:bigint>" in get_physical_plan(
        queries.loan_owners(spark, sample_folder)
    )


_FIELD_STRATEGY = st.tuples(
    st.one_of(st.text('a1 ,"\\é', max_size=6), st.sampled_from(MISSING_MARKERS)),
    st.booleans(),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(_FIELD_STRATEGY, min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_split_fields_round_trips_quoted_fields(spark, records):
    def encode_field(text: str, always_quoted: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if always_quoted or "," in text or '"' in text
            else text
        )

    lines_df = create_small_dataframe(
        spark,
        [(",".join(encode_field(*field) for field in record),) for record in records],
        "line string",
    )
    expected = [
        ([None if text in MISSING_MARKERS else text for text, _ in record],)
        for record in records
    ]
    assert rows_of(lines_df.select(split_fields(col("line")))) == expected


def test_fast_path_matches_only_valid_lines(spark):
    fields = [
        "",
        "7",
        "-1.5e3",
        "1.",
        "9" * 19,
        "NA",
        "NaN",
        "NAN",
        "a",
        '"7"',
        '"a,1"',
        '"',
        'a"',
        '"a""',
        "1,2",
    ]
    lines_df = create_small_dataframe(
        spark,
        [(",".join(record),) for record in product(fields, repeat=3)],
        "line_text string",
    )
    for dtypes in permutations(("bigint", "double", "string")):
        positions = (lit([dtypes.index(dtype)]) for dtype in ("bigint", "double"))
        fast_path_df = lines_df.filter(
            col("line_text").rlike(build_fast_path_pattern(dtypes))
        )
        assert {
            row.reason
            for row in validate_lines(
                fast_path_df, lit(list(dtypes)), *positions
            ).collect()
        } == {None}


def test_lines_are_parsed_or_quarantined_with_reason(warehouse, tmp_path):
    valid_lines = ['1,-2," C,x"', '"007",NA', "1,-2,0", "1,-2,0"]
    bad_number_lines = [f"1,{number},C" for number in [*BAD_NUMBERS, "1.0"]]
    lines = [
        HEADER,
        *valid_lines,
        "",
        *bad_number_lines,
        "x,y,C",
        "x,2,C,",
        " ",
        HEADER,
    ]
    path = write_delivery(tmp_path, months=lines) + "/months.csv"
    assert stage_file(path, schemas.BUREAU_MONTHS, warehouse) == (
        4,
        len(bad_number_lines) + 4,
    )
    accepted_rows = [(1, -2, " C,x"), (7, None, None), (1, -2, "0"), (1, -2, "0")]
    assert_same_rows(warehouse.read(schemas.BUREAU_MONTHS), accepted_rows)
    assert_same_rows(
        warehouse.read(get_quarantine_table_name(schemas.BUREAU_MONTHS)),
        [
            *(("bad_number", "MONTHS_BALANCE", line) for line in bad_number_lines),
            *(("bad_number", "SK_ID_BUREAU", line) for line in ("x,y,C", " ", HEADER)),
            ("extra_fields", None, "x,2,C,"),
        ],
    )


def test_columns_are_matched_by_name_in_gzip_file_with_bom_and_crlf(
    warehouse, tmp_path
):
    path = tmp_path / "months.csv.gz"
    path.write_bytes(
        gzip.compress('\ufeffStatus,"Sent, by",sk_id_bureau,\r\nC,12,5,x\r\n'.encode())
    )
    stage_file(str(path), schemas.BUREAU_MONTHS, warehouse)
    staged_row = warehouse.read(schemas.BUREAU_MONTHS).first().asDict()
    assert staged_row == {
        "sk_id_bureau": 5,
        "months_balance": None,
        "status": "C",
        "sent, by": 12,
        "column_4": "x",
    }


def test_infers_undeclared_numeric_columns_and_accepts_decimal_integers(
    warehouse, tmp_path
):
    path = write_delivery(
        tmp_path,
        months=[
            f"{HEADER},SCORE,FLAG",
            "1,-2.0,0,0.5,1",
            "2,-3.0,1,NA,0",
            "x,-4.0,1,1,0",
        ],
    )
    assert stage_file(
        f"{path}/months.csv",
        schemas.BUREAU_MONTHS,
        warehouse,
        Typing(decimal_integers=True),
    ) == (2, 1)
    staged_df = warehouse.read(schemas.BUREAU_MONTHS)
    assert [dtype for _, dtype in staged_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "double",
        "bigint",
    ]
    assert_same_rows(staged_df, [(1, -2, "0", 0.5, 1), (2, -3, "1", None, 0)])


def test_undeclared_types_are_inferred_from_accepted_lines_unless_kept_as_string(
    warehouse, tmp_path
):
    path = (
        write_delivery(
            tmp_path,
            any=["ID,SCORE,NOTE", "1,7,a", "2,NA,3", "bad id,text,b", "4,0.5,c,extra"],
        )
        + "/any.csv"
    )
    assert stage_file(path, "any", warehouse, Typing({"any": {"id": "bigint"}})) == (
        2,
        2,
    )
    assert_same_rows(warehouse.read("any"), [(1, 7, "a"), (2, None, "3")])
    assert stage_file(path, "any", warehouse, UNDECLARED_AS_STRING) == (3, 1)
    assert {dtype for _, dtype in warehouse.read("any").dtypes} == {"string"}


def test_type_inference_scans_all_lines_and_files(spark, tmp_path):
    folder = write_delivery(
        tmp_path,
        one=["A,B,C,D,E", *["1,2,3,,5"] * 5000, "1,2.5,three,NA,5"],
        other=["E", "0.5"],
    )
    df, _ = read_csv(spark, f"{folder}/one.csv", f"{folder}/other.csv")
    assert df.dtypes[:5] == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "double"),
        ("e", "double"),
    ]
    assert df.count() == 5001


def test_every_nonempty_delivered_line_is_accepted_or_rejected(spark, tmp_path):
    files = [
        (1, 1, "installments_payments.csv", "NOTE,PAID"),
        (2, 2, "installments_payments.csv", "NOTE"),
    ]
    lines = [
        (1, 1, '"a,b",2'),
        (2, 1, ""),
        (3, 1, "short"),
        (4, 1, "c,3,extra"),
        (5, 2, "NOTE"),
        (6, 2, "d"),
    ]
    folder = write_input_tables(
        tmp_path, {schemas.ARCHIVED_FILES: files, schemas.ARCHIVED_LINES: lines}
    )
    assert_same_rows(
        queries.delivered_payments(spark, folder).select(
            "delivery", "note", "paid", "load_outcome", "rejected_line"
        ),
        [
            (1, "a,b", 2, "accepted", None),
            (1, "short", None, "accepted", None),
            (1, "c", 3, "rejected", "c,3,extra"),
            (2, "NOTE", None, "accepted", None),
            (2, "d", None, "accepted", None),
        ],
    )


def test_all_readers_treat_repeated_header_as_data(spark, tmp_path):
    files = [(1, 1, "application_test.csv", "SEGMENT,BRANCH")]
    lines = [(1, 1, "a,b"), (2, 1, "SEGMENT,BRANCH")]
    folder = write_input_tables(
        tmp_path, {schemas.ARCHIVED_FILES: files, schemas.ARCHIVED_LINES: lines}
    )
    applications_df = queries.delivered_applications(spark, folder).select(
        "segment", "branch"
    )
    assert_same_rows(applications_df, [("a", "b"), ("SEGMENT", "BRANCH")])
    assert (
        jobs.stage_csv_files(spark, folder)
        .filter("status = 'loaded'")
        .first()
        .rows_loaded
        == 2
    )


def test_delivery_parsing_matches_python_csv_module(spark, odd_folder):
    tables = build_edge_case_tables()
    accepted_df = queries.delivered_payments(spark, odd_folder).filter(
        "load_outcome = 'accepted'"
    )
    for file_id, delivery, name, header in tables[schemas.ARCHIVED_FILES]:
        if name.startswith("installments"):
            columns = header.lower().split(",")
            records = csv.reader(
                text
                for _, line_file_id, text in tables[schemas.ARCHIVED_LINES]
                if line_file_id == file_id and text
            )
            padded = (
                record + [""] * (len(columns) - len(record))
                for record in records
                if len(record) <= len(columns)
            )
            expected = [
                [None if text in MISSING_MARKERS else text for text in record]
                for record in padded
            ]
            assert_same_rows(
                accepted_df.filter(col("delivery") == delivery).select(columns),
                expected,
            )


def test_missing_file_preserves_table_and_rerun_is_idempotent(warehouse, tmp_path):
    first_delivery = write_delivery(
        tmp_path / "first",
        bureau_balance=[HEADER, "1,-1,C"],
        bureau=["SK_ID_BUREAU", "1", "2"],
    )
    second_delivery = write_delivery(
        tmp_path / "second",
        bureau_balance=[HEADER, "2,-1,C", "3,-1,C", "x"],
        stray=["A", "1"],
    )
    stage_delivery(first_delivery, warehouse)
    results = stage_delivery(second_delivery, warehouse)
    results_by_file = {result.file_name: result[2:] for result in results}
    assert results_by_file.keys() == schemas.DELIVERY_FILES.keys()
    assert results_by_file["bureau_balance.csv"] == ("loaded", 2, 1, 2)
    assert results_by_file["bureau.csv"] == ("skipped", 0, 0, 2)
    assert results_by_file["application_test.csv"] == ("skipped", 0, 0, None)
    assert stage_delivery(second_delivery, warehouse) == results


def test_header_only_file_truncates_table(warehouse, tmp_path):
    folder = write_delivery(tmp_path, full=[HEADER, "1,-1,C"], bare=[HEADER])
    stage_file(f"{folder}/full.csv", schemas.BUREAU_MONTHS, warehouse)
    assert stage_file(f"{folder}/bare.csv", schemas.BUREAU_MONTHS, warehouse) == (0, 0)
    assert warehouse.read(schemas.BUREAU_MONTHS).count() == 0


def test_load_failure_before_commit_leaves_table_unchanged(
    warehouse, tmp_path, monkeypatch
):
    def fail_commit(*_, **__):
        raise InterruptedError

    folder = write_delivery(tmp_path, old=[HEADER, "1,-1,C"], new=[HEADER, "2,-1,C"])
    stage_file(f"{folder}/old.csv", schemas.BUREAU_MONTHS, warehouse)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(staging, "commit_outcomes", fail_commit)
        stage_file(f"{folder}/new.csv", schemas.BUREAU_MONTHS, warehouse)
    assert rows_of(warehouse.read(schemas.BUREAU_MONTHS)) == [(1, -1, "C")]
    stage_file(f"{folder}/new.csv", schemas.BUREAU_MONTHS, warehouse)
    assert rows_of(warehouse.read(schemas.BUREAU_MONTHS)) == [(2, -1, "C")]


def test_invalid_deliveries_are_rejected(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        stage_delivery(str(tmp_path / "mistyped"), warehouse)
    with pytest.raises(ValueError, match="same header"):
        stage_file(
            write_delivery(tmp_path / "parts", a=["A,B", "1,2"], b=["B,A", "2,1"]),
            "mixed",
            warehouse,
        )
    with pytest.raises(ValueError, match="twice"):
        stage_file(write_delivery(tmp_path / "twice", a=["A,a"]), "mixed", warehouse)
    assert not warehouse.exists("mixed")


def test_restore_preserves_header_and_line_order(
    spark, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("lendwright.sources.archive.FILES_PER_JOB", 5)
    tables = build_edge_case_tables()
    folders = Archive.open(ParquetFolder(spark, odd_folder)).restore(str(tmp_path))
    assert list(folders) == [3, 10]
    for file_id, delivery, name, header in tables[schemas.ARCHIVED_FILES]:
        lines = [
            text
            for _, line_file_id, text in tables[schemas.ARCHIVED_LINES]
            if line_file_id == file_id
        ]
        assert Path(folders[delivery], name).read_text() == "\n".join(
            [header, *lines, ""]
        )


def test_large_files_are_restored_as_part_files_with_same_load_report(
    spark, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("lendwright.sources.archive.LINES_PER_PART", 20)
    folders = (
        Archive.open(ParquetFolder(spark, odd_folder))
        .named("bureau.csv")
        .restore(str(tmp_path))
    )
    assert len(list(Path(folders[3], "bureau.csv").glob("part-*"))) == 3
    assert_matches_sql(jobs.stage_csv_files, jobs_sql.LOAD_REPORT, spark, odd_folder)

import hashlib
import random
import re

from lendwright.llm import queries
from lendwright.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows

# All credentials in this file are fake test data.
DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
BASELINE_RULES = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def assert_contains_baseline_spans(report, folder):
    rows_by_id = {row.doc_id: row for row in report}
    assert len(rows_by_id) == len(report)
    for doc in read_rows(folder, "documents"):
        spans = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, min_length)) in enumerate(BASELINE_RULES.items())
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[1]) >= min_length
        ]
        row, span_labels = rows_by_id.pop(doc["doc_id"]), [
            label for *_, label in sorted(spans)
        ]
        assert row[1:4] == tuple(
            sum(label.startswith(kind) for label in span_labels)
            for kind in BASELINE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_labels).encode()).hexdigest()
        )
        assert [
            label
            for label in row.spans.split(",")
            if label.split(":")[0] in BASELINE_RULES
        ] == span_labels
    assert not rows_by_id


def test_report_contains_baseline_regex_spans(spark, sample_folder):
    report = queries.document_secrets(spark, sample_folder).collect()
    assert any(row.n_assign for row in report)
    assert_contains_baseline_spans(report, sample_folder)


def test_offsets_use_code_points_with_overlapping_and_partial_matches(
    spark, tmp_path, as_if_large
):
    fragments = [
        "TOKEN=",
        "secret",
        " = ",
        "Api_Key\": '",
        "AKIA",
        "Q7ZP4M2",
        "0a1b2c3d",
        "😀é",
        "\n",
        "paſswd=",
        ":",
        "g",
    ]
    rng = random.Random(11)
    texts = [
        "".join(rng.choices(fragments, [2, 2, 2, 1, 2, 5, 6, 1, 1, 1, 1, 1], k=60))
        for _ in range(200)
    ]
    rows = [
        (doc_id, None, text)
        for doc_id, text in enumerate(
            [*texts, *EDGE_CASE_TEXTS, "token=secret = abcdefghijklm"]
        )
    ]
    folder = write_tables(
        tmp_path,
        documents=with_conflicting_columns(
            create_corpus_df(spark, rows, DOCUMENTS_SCHEMA)
        ),
    )
    assert_contains_baseline_spans(
        queries.document_secrets(spark, folder).collect(), folder
    )


def test_owner_count_distinguishes_live_credentials_from_examples(spark):
    example_secret = "token=Zq8Lm2Xv9Rt4Kp"
    live_secret = "token = 9f8e7d6c5b4a39281706"
    opaque_token = "k3J9xQ2mV7pL4wZ8nR5tY1uB6"
    rows = [
        *(
            (doc_id, f"owner{doc_id}", f"{example_secret} {opaque_token[::-1]}")
            for doc_id in range(6)
        ),
        *(
            (doc_id, "one", f"é {live_secret}; {opaque_token}")
            for doc_id in (10, 11, 11, None)
        ),
        *(
            (doc_id, owner, "passwd: Tr5kW9zH2qLx")
            for doc_id, owner in ((20, "one"), (21, None))
        ),
        (30, "one", "password = your_password_here"),
        (40, "one", "db://admin:p4Ss9xWq2z@host"),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows, DOCUMENTS_SCHEMA))
    findings_df = find_secrets(docs_df)
    assert_same_rows(
        findings_df.groupBy("kind", "n_repositories", "n_owners", "verdict").count(),
        [
            ("assign", 6, 6, "example", 6),
            *((kind, 3, 1, "live", 3) for kind in ("assign", "hex", "opaque_token")),
            ("assign", 2, 2, "shared", 2),
            ("assign", 1, 1, "placeholder", 1),
            ("url_password", 1, 1, "live", 1),
        ],
    )
    redacted_rows = redact_secrets(docs_df, findings_df, "#").collect()
    assert_conflicting_columns_preserved(redacted_rows)
    expected = (
        [rows[0][2]] * 6
        + ["é token = #; #"] * 4
        + ["passwd: #"] * 2
        + [rows[-2][2], "db://admin:#@host"]
    )
    assert sorted(row.text for row in redacted_rows) == sorted(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.document_secrets(
            spark,
            write_tables(
                tmp_path, documents=create_corpus_df(spark, [], DOCUMENTS_SCHEMA)
            ),
        ).count()
        == 0
    )

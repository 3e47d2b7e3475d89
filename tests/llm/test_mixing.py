import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from lendwright.llm import queries
from lendwright.llm.mixing import Mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    read_rows,
    with_conflicting_columns,
    tokenize,
    write_tables,
)
from tests.support import assert_same_rows


def compute_expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(source_sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3.0 * source_sizes[source]
            for source, weight in uncapped_weights.items()
            if weight * scale > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_matches_target_mix(report, folder):
    docs = {
        row["doc_id"]: (row["source"], len(tokenize(row["text"])))
        for row in read_rows(folder, "documents")
    }
    doc_sizes_by_source = defaultdict(list)
    sampled_sizes = Counter()
    for source, size in docs.values():
        doc_sizes_by_source[source].append(size)
    source_sizes = {
        source: sum(doc_sizes) for source, doc_sizes in doc_sizes_by_source.items()
    }
    targets = compute_expected_targets(source_sizes)
    expected = [
        (doc_id, size, source_sizes[source], targets[source])
        for doc_id, (source, size) in docs.items()
    ]
    assert_same_rows([row[:4] for row in report], expected)
    for row in report:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max(doc_sizes) / 2 + 1
        for source, doc_sizes in doc_sizes_by_source.items()
    )


def test_balanced_sources_are_within_two_percent_of_targets(spark, sample_folder):
    report_df = queries.source_mix(spark, sample_folder)
    assert_matches_target_mix(report_df.collect(), sample_folder)
    for _, target, sampled_size in (
        report_df.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.02)


def test_mix_redistributes_excess_from_capped_sources_and_is_deterministic(
    spark, tmp_path, request
):
    rng = random.Random(10)
    sources = (
        ["hot"] * 400
        + ["Z"] * 30
        + ["é"] * 3
        + ["😀"] * 60
        + ["￮"] * 9
        + [""] * 20
        + [None] * 50
    )
    rows = [(source, "w " * rng.randint(1, 50)) for source in sources]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] + [("wordless", None)]
    docs_df = create_corpus_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )
    folder = write_tables(tmp_path, documents=with_conflicting_columns(docs_df))
    report = queries.source_mix(spark, folder).collect()
    assert_matches_target_mix(report, folder)
    request.getfixturevalue("as_if_large")
    assert_same_rows(queries.source_mix(spark, folder), report)


def test_factorised_sampling_rates_meet_targets_on_two_columns(spark):
    cells = (
        [("web", "en")] * 300
        + [("web", "de")] * 200
        + [("books", "en")] * 200
        + [("books", "de")] * 300
    )
    rows = [(doc_id, *cell, 10) for doc_id, cell in enumerate(cells)]
    docs_df = create_corpus_df(
        spark, rows, "doc_id long, source string, lang string, size long"
    )
    targets = {
        "source": create_corpus_df(
            spark, [("web", 3000.0), ("books", 7000.0)], "source string, target double"
        ),
        "lang": create_corpus_df(
            spark, [("en", 6500.0), ("de", 3500.0)], "lang string, target double"
        ),
    }
    mix = Mix.balance(docs_df, targets)
    rates = {tuple(row.cell): row.rate for row in mix.cells.collect()}
    assert mix.largest_miss < 1e-5
    assert rates["web", "en"] * rates["books", "de"] == pytest.approx(
        rates["web", "de"] * rates["books", "en"]
    )
    mixed_rows = mix.apply(docs_df, col("size")).collect()
    assert sum(row.size for row in mixed_rows if row.source == "web") == pytest.approx(
        3000, abs=10
    )
    assert sum(row.size for row in mixed_rows if row.lang == "en") == pytest.approx(
        6500, abs=10
    )
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)


def test_handles_zero_missing_and_infeasible_targets(spark):
    rows = [
        (1, "none", 5),
        (None, "free", 5),
        (3, "short", 5),
        (3, "short", 5),
        (4, "short", None),
    ]
    docs_df = create_corpus_df(spark, rows, "doc_id long, source string, size long")
    targets_df = create_corpus_df(
        spark, [("none", 0.0), ("short", 60.0)], "source string, target double"
    )
    mix = Mix.balance(docs_df, {"source": targets_df})
    copies_df = mix.with_copies(docs_df, col("size")).select("doc_id", "copies")
    assert_same_rows(copies_df, [(1, 0), (None, 1), (3, 3), (3, 3), (4, 0)])
    assert mix.largest_miss == pytest.approx(0.5)

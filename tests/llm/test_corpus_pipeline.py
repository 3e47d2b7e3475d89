import random

import corpus_pipeline
from lendwright.scratch import stored
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(13)
    clean_texts = {
        doc_id: generate_text(rng, 150, ("aa", "bb")[doc_id % 2])
        for doc_id in range(120)
    }
    benchmark_text = generate_text(rng, 20)
    long_text = generate_text(rng, 20_000)
    dropped_by_stage = {
        "language_id": {
            200: None,
            201: "",
            202: "12 + 34",
            203: generate_text(rng, 150, "cc"),
        },
        "exact_dedup": {210: clean_texts[0], 211: clean_texts[1].replace(" ", "\n")},
        "near_dedup": {220: f"{clean_texts[2]} the end", 221: clean_texts[4].upper()},
        "decontamination": {230: f"{generate_text(rng, 100)} {benchmark_text}"},
    }
    extra_texts = {
        doc_id: text
        for cases in dropped_by_stage.values()
        for doc_id, text in cases.items()
    }
    extra_texts |= {240: f"{long_text} {benchmark_text}", None: generate_text(rng, 150)}
    rows = [
        (doc_id, text, ("aa", "bb")[doc_id % 2], "abc"[doc_id % 3], len(text))
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, text, None, None, len(text) if text else None)
        for doc_id, text in extra_texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*rows, rows[7]], DOCUMENTS_SCHEMA)
    )
    folder = write_tables(
        tmp_path, benchmark=create_corpus_df(spark, [(1, benchmark_text)], ITEMS_SCHEMA)
    )
    expected_dtypes = docs_df.dtypes

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected_ids = {*clean_texts, *extra_texts}
    for name, stage in filter_stages:
        docs_df = stored(stage(spark, docs_df, folder))
        retained_rows = docs_df.collect()
        expected_ids -= dropped_by_stage[name].keys()
        assert docs_df.dtypes == expected_dtypes
        assert {row.doc_id for row in retained_rows} == expected_ids
    assert len(retained_rows) == len(expected_ids)
    assert all(
        row.text == (clean_texts | extra_texts | {240: f"{long_text} ."})[row.doc_id]
        for row in retained_rows
    )
    assert all(row.n_chars == len(row.text) for row in retained_rows)

    mixed_rows = mix_stage(spark, docs_df, folder).collect()
    assert_conflicting_columns_preserved(mixed_rows)
    count_a, count_b, count_c = (
        sum(row.source == source for row in mixed_rows) for source in "abc"
    )
    assert abs(count_a - 5 * count_c) <= 4
    assert abs(count_b - 2 * count_c) <= 2


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        documents=create_corpus_df(spark, [], DOCUMENTS_SCHEMA),
        benchmark=create_corpus_df(spark, [], ITEMS_SCHEMA),
    )
    mixed_df = corpus_pipeline.run(spark, folder)
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert mixed_df.count() == 0

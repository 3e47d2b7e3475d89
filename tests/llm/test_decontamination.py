import hashlib
import random
from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lendwright.llm import decontamination, queries
from lendwright.llm.decontamination import decontaminate, find_contamination
from lendwright.llm.suffix_automaton import SuffixAutomaton
from lendwright.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize,
    write_tables,
)
from tests.support import assert_same_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def find_ngram_matches(words, items, ngram_size):
    """Return (start, exclusive end, item ID) for each occurrence of an item's n-grams in ``words``."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        for start in range(max(len(item) - ngram_size + 1, 1) if item else 0):
            item_ids_by_ngram[tuple(item[start : start + ngram_size])].add(item_id)
    spans = (
        (start, start + size)
        for size in set(map(len, item_ids_by_ngram))
        for start in range(len(words) - size + 1)
    )
    return {
        (start, end, item_id)
        for start, end in spans
        for item_id in item_ids_by_ngram.get(tuple(words[start:end]), ())
    }


def compute_expected_contamination(folder):
    items = [
        (str(row["item_id"]), tokenize(row["text"], WORD_PATTERN))
        for row in read_rows(folder, "benchmark")
    ]
    for row in read_rows(folder, "documents"):
        words = tokenize(row["text"], WORD_PATTERN)
        matches = find_ngram_matches(words, items, 13)
        hit_positions = {pos for start, end, _ in matches for pos in range(start, end)}
        item_ids = {item_id for *_, item_id in matches}
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        yield row["doc_id"], len(words), len(hit_positions), len(
            item_ids
        ), digest, bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abcd", max_size=30),
    st.integers(1, 5),
)
def test_suffix_automaton_finds_all_ngram_matches_and_item_ids(items, text, ngram_size):
    def to_words(texts):
        return Words.of(pa.array([" ".join(text) for text in texts], pa.string()))

    text *= 25
    automaton = SuffixAutomaton(to_words(items), ngram_size)
    matches = automaton.find(to_words([text]))
    item_ids, counts = automaton.items_of(matches.states)
    actual = set(
        zip(matches.starts.repeat(counts), matches.ends.repeat(counts), item_ids)
    )
    assert actual == find_ngram_matches(text, list(enumerate(items)), ngram_size)
    for end, length in zip(matches.ends, matches.lengths):
        assert any(text[end - length : end] in item for item in items)
        assert length == end or not any(
            text[end - length - 1 : end] in item for item in items
        )


def test_report_matches_reference(spark, sample_folder):
    expected = list(compute_expected_contamination(sample_folder))
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_folder).drop("longest_match"),
        expected,
    )


def test_edge_cases_with_sharded_benchmark_match_reference(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "AUTOMATON_TEXT_BYTES", 400)
    rng = random.Random(3)
    words = generate_text(rng, 60).split()
    items = [
        " ".join(words[:30]),
        " ".join(words[15:45]),
        " ".join(words[20:]),
        "ÉCOLE 😀",
        "one",
        "?!",
        None,
        "line feed",
    ]
    passages = [
        " -- ".join(words[start : start + size])
        for start in (0, 25)
        for size in (12, 13, 35)
    ]
    overlapping_texts = [
        f"é {generate_text(rng, 40)} {passage.upper()}" for passage in passages
    ]
    folder = write_tables(
        tmp_path,
        documents=with_conflicting_columns(
            create_corpus_df(
                spark, enumerate([*EDGE_CASE_TEXTS, *overlapping_texts, "one " * 5000])
            )
        ),
        benchmark=create_corpus_df(
            spark, [*enumerate(items, 8), (8, items[0])], ITEMS_SCHEMA
        ),
    )
    assert_same_rows(
        queries.benchmark_contamination(spark, folder).drop("longest_match"),
        compute_expected_contamination(folder),
    )


def test_drops_contaminated_documents_and_removes_matched_spans_from_others(spark):
    filler = "é😀 word " * 60
    rows = [
        (1, "The Secret answer!"),
        (2, f"{filler}(the secret, answer) end"),
        (None, "clean"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, [*rows, rows[1]]))
    retained_rows = decontaminate(
        docs_df, create_corpus_df(spark, [(None, "the secret answer")], ITEMS_SCHEMA)
    ).collect()
    assert_conflicting_columns_preserved(retained_rows)
    assert_same_rows(
        [row[:2] for row in retained_rows], [(2, f"{filler}() end")] * 2 + rows[2:]
    )


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = find_contamination(
        create_corpus_df(spark, [(1, "two words")]),
        create_corpus_df(spark, [], ITEMS_SCHEMA),
    )
    assert_same_rows(
        report_df.select("n_words", "n_hit", "item_ids", "contaminated"),
        [(2, 0, [], False)],
    )

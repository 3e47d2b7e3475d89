import random
import re
from itertools import accumulate, pairwise

import pyarrow as pa

from lendwright.llm import queries
from lendwright.llm.arrays import odd_multipliers, window_hashes
from lendwright.llm.span_dedup import (
    COUNT_COLUMNS,
    WINNOWING_SEED,
    SpanRule,
    remove_repeated_spans,
)
from lendwright.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows


def split_sentences(text):
    """Split text into sentences, preserving trailing whitespace."""
    sentences, in_sentence = [], False
    for token in re.findall(r"\s*\S+\s*", text or "", re.ASCII):
        sentences.append(sentences.pop() + token if in_sentence else token)
        in_sentence = not re.search(r"""[.!?]["')\]]?\s*\Z|\n\s*\Z""", token, re.ASCII)
    return sentences


def get_spans(sentence_lengths, rule):
    def meets_min_length(start, end):
        num_words = sum(sentence_lengths[start:end])
        return num_words >= rule.enough_words or (
            end - start >= rule.sentences and num_words >= rule.min_words
        )

    num_sentences = len(sentence_lengths)
    forward_spans = (
        next(
            ((s, e) for e in range(s + 1, num_sentences + 1) if meets_min_length(s, e)),
            None,
        )
        for s in range(num_sentences)
    )
    backward_spans = (
        next(((s, e) for s in reversed(range(e)) if meets_min_length(s, e)), None)
        for e in range(num_sentences + 1)
    )
    return sorted({*forward_spans, *backward_spans} - {None})


def select_anchor_positions(text, sentence_spans, rule):
    """Return the word offsets of the anchors selected by winnowing in passages that contain no sentence span."""
    word_hashes = Words.of(pa.array([text], pa.string())).hashes()
    hashes = window_hashes(
        word_hashes, odd_multipliers(rule.enough_words, WINNOWING_SEED)
    ).tolist()
    covered_starts = {
        offset
        for start, end in sentence_spans
        for offset in range(end + 1 - rule.passage_words, start)
    }
    uncovered_starts = (
        set(range(len(word_hashes) - rule.passage_words + 1)) - covered_starts
    )
    num_candidates = rule.passage_words - rule.enough_words + 1
    return sorted(
        {
            min(range(offset, offset + num_candidates), key=hashes.__getitem__)
            for offset in uncovered_starts
        }
    )


def deduplicate_sequentially(rows, rule):
    seen = set()
    for doc_id, text in sorted(rows):
        sentences, words = [
            tuple(tokenize(sentence)) for sentence in split_sentences(text)
        ], tuple(tokenize(text))
        sentence_lengths, removed_positions = [
            len(sentence) for sentence in sentences
        ], set()
        offsets = [0, *accumulate(sentence_lengths)]
        spans = [
            (offsets[start], offsets[end], tuple(sentences[start:end]))
            for start, end in get_spans(sentence_lengths, rule)
        ]
        for start in select_anchor_positions(text, [span[:2] for span in spans], rule):
            spans.append(
                (
                    start,
                    start + rule.enough_words,
                    words[start : start + rule.enough_words],
                )
            )
        for start, end, content in spans:
            if content in seen:
                removed_positions.update(range(start, end))
            seen.add(content)
        raw_tokens = re.findall(r"\s*\S+\s*", text or "", re.ASCII)
        cleaned_text = "".join(
            token
            for position, token in enumerate(raw_tokens)
            if position not in removed_positions
        )
        counts = (
            len(sentences),
            sum(
                removed_positions.issuperset(range(*bounds))
                for bounds in pairwise(offsets)
            ),
            len(words),
            len(removed_positions),
        )
        yield doc_id, *counts, (
            cleaned_text.rstrip(" \t\n\v\f\r") if removed_positions else text
        )


def test_report_matches_sequential_reference(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_folder, "documents")
    ]
    assert_same_rows(
        queries.without_repeated_passages(spark, sample_folder),
        deduplicate_sequentially(rows, SpanRule()),
    )


def test_frequent_passage_and_edge_cases_match_sequential_reference(spark, as_if_large):
    rng = random.Random(5)
    rule = SpanRule(sentences=2, min_words=3, enough_words=6)
    passage = generate_text(rng, 60, "bb")
    texts = [
        f'{generate_text(rng, 20)}"\n{passage} {generate_text(rng, 9, "cc")}'
        for _ in range(200)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                passage.replace(" ", "  "),
                "Again and again! " * 9,
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    cleaned_rows = remove_repeated_spans(
        with_conflicting_columns(create_corpus_df(spark, rows)), rule
    ).collect()
    assert_conflicting_columns_preserved(cleaned_rows)
    assert_same_rows(
        [
            [row[name] for name in ("doc_id", *COUNT_COLUMNS, "text")]
            for row in cleaned_rows
        ],
        deduplicate_sequentially(rows, rule),
    )
    assert [row.doc_id for row in cleaned_rows if passage in (row.text or "")] == [0]


def test_detects_duplicates_regardless_of_sentence_boundaries_and_preserves_unique_words(
    spark,
):
    rng, rule, rows = random.Random(7), SpanRule(), []

    def generate_words(prefix, count, avg_sentence_length):
        endings = rng.choices(("", "."), (avg_sentence_length - 1, 1), k=count)
        return [f"{prefix}{rng.getrandbits(48)}{ending}" for ending in endings]

    for avg_sentence_length in (2, 10, 30, 100, 10_000) * 40:
        passage = generate_words("shared", rule.passage_words, avg_sentence_length)
        for _ in ("first", "later"):
            before, after = (
                generate_words("own", rng.randrange(80), avg_sentence_length)
                for _ in range(2)
            )
            rows.append((len(rows), " ".join(before + passage + after)))
    cleaned_rows = sorted(
        remove_repeated_spans(create_corpus_df(spark, rows)).collect()
    )
    assert [(row.doc_id, row.text) for row in cleaned_rows[::2]] == rows[::2]
    assert all(row.n_removed_words >= rule.min_words for row in cleaned_rows[1::2])
    assert [row.text.count("own") for row in cleaned_rows] == [
        text.count("own") for _, text in rows
    ]


def test_preserves_text_of_rows_with_tied_or_null_ids(spark):
    text = generate_text(random.Random(6), 60)
    cleaned_df = remove_repeated_spans(
        create_corpus_df(spark, [(None, text), (1, text), (1, text), (2, text)])
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(None, text), (1, text), (1, text), (2, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_corpus_df(spark, [])).count() == 0

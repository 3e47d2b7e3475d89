import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from lendwright.llm import batches, queries
from lendwright.llm.ppm import PpmModel
from lendwright.llm.sharded_counts import score_documents
from lendwright.llm.unigram import UnigramModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize,
    write_tables,
)
from tests.support import assert_same_rows


def get_context_symbol_pairs(text, order):
    padded = b"\xff" * order + (text or "").encode() + b"\xff"
    return [
        (padded[position - order : position], padded[position])
        for position in range(order, len(padded))
    ]


class ReferencePpm:
    """Reference PPM model that scores one byte at a time using an explicit exclusion set."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for context, symbol in (
            event for text in texts for event in get_context_symbol_pairs(text, order)
        ):
            for backoff in range(order + 1):
                self.seen[context[backoff:]][symbol] += 1

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                candidate: n
                for candidate, n in self.seen[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return math.fsum(
            math.log10(self.probability(*event))
            for event in get_context_symbol_pairs(text, self.order)
        )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def compute_expected_baseline(rows):
    tokens_by_doc = {row["doc_id"]: [*tokenize(row["text"]), None] for row in rows}
    token_counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = token_counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        score = math.fsum(
            math.log10((token_counts[token] + 1) / (total + len(token_counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in token_counts for token in tokens
        ), total, score


def test_baseline_matches_reference_and_held_out_text_compresses(spark, sample_folder):
    report = queries.language_model_scores(spark, sample_folder).collect()
    assert_same_rows(
        [row[:6] for row in report],
        compute_expected_baseline(read_rows(sample_folder, "documents")),
    )
    bits_per_byte = sorted(row.bits_per_byte for row in report if row.held_out)
    assert bits_per_byte[len(bits_per_byte) // 2] < 3


def test_edge_case_scores_match_reference_ppm(spark, tmp_path, as_if_large):
    rng = random.Random(4)
    texts = [
        *(generate_text(rng, 40, language) for language in ("aa", "bb", "cc") * 12),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        f"{text}¿Z9" if is_held_out(doc_id) else text
        for doc_id, text in enumerate(texts)
    ]
    folder = write_tables(
        tmp_path,
        documents=with_conflicting_columns(create_corpus_df(spark, enumerate(texts))),
    )
    reference = ReferencePpm(
        [text for doc_id, text in enumerate(texts) if not is_held_out(doc_id)], order=4
    )
    assert sum(
        reference.probability(b"ethe", symbol) for symbol in range(256)
    ) == pytest.approx(1)
    expected = [
        (*row, reference.score(texts[row[0]]))
        for row in compute_expected_baseline(read_rows(folder, "documents"))
    ]
    assert_same_rows(
        queries.language_model_scores(spark, folder).drop("bits_per_byte"), expected
    )


def test_max_order_ppm_scores_rows_with_null_and_duplicate_ids(spark, monkeypatch):
    training_texts = ["abracadabra abracadabra", "cadabra"]
    rows = [(None, "abracadabrx"), (1, "dab"), (1, "dab")]
    model = PpmModel(create_corpus_df(spark, enumerate(training_texts)), order=7)
    reference = ReferencePpm(training_texts, order=7)
    expected = [(doc_id, reference.score(text), len(text) + 1) for doc_id, text in rows]
    assert_same_rows(score_documents(create_corpus_df(spark, rows), [model]), expected)

    def get_event_keys():
        return [
            key
            for keys, _ in model.counts.events.of(pa.array(training_texts))
            for key in keys
        ]

    single_window_keys = get_event_keys()
    monkeypatch.setattr(batches, "WINDOW_SYMBOLS", 5)
    assert get_event_keys() == single_window_keys


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = create_corpus_df(spark, [])
    models = [UnigramModel(empty_df), PpmModel(empty_df)]
    assert_same_rows(
        score_documents(create_corpus_df(spark, [(1, "a b")]), models),
        [(1, 3, 0, 0.0, -4 * math.log10(256), 4)],
    )
    assert score_documents(empty_df, models).count() == 0

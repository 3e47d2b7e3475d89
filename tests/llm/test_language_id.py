import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lendwright.llm import batches, queries
from lendwright.llm.kneser_ney import KneserNey, character_ngrams, cross_entropies
from lendwright.llm.language_id import LanguageIdentifier, TrainingConfig
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "lang string, text string"


def fit_ngram_model(text, order):
    ((unique_ngrams, codes, _),) = character_ngrams([text], order)
    return KneserNey(unique_ngrams, np.bincount(codes))


def compute_reference_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability of ``ngram`` from n-gram counts of the same order."""
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = compute_reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    num_singletons, num_doubletons = (
        list(counts.values()).count(count) for count in (1, 2)
    )
    discount = min(
        max(num_singletons / max(num_singletons + 2 * num_doubletons, 1), 0.1), 0.9
    )
    mass = (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    )
    return mass / sum(successor_counts) if successor_counts else lower_order_prob


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [
        (language, generate_text(rng, 80, language)) for language in ("aa", "bb") * 60
    ]
    return create_corpus_df(
        spark,
        [
            *rows,
            rows[0],
            (None, generate_text(rng, 80, "cc")),
            ("zz", None),
            ("zz", "123"),
        ],
        LABELLED_SCHEMA,
    )


def test_cross_entropy_matches_reference_across_window_sizes(monkeypatch):
    training_text = generate_text(random.Random(8), 60, "bb")
    texts = ["schein ü 😀 qq", "", "keit"]
    model = fit_ngram_model(training_text, 3)
    counts = Counter(
        f"  {training_text}"[start : start + 3] for start in range(len(training_text))
    )
    bits = [
        [
            -np.log2(
                compute_reference_probability(counts, f"  {text}"[start : start + 3])
            )
            for start in range(len(text))
        ]
        for text in texts
    ]
    for window_size in (4, 1000):
        monkeypatch.setattr(batches, "WINDOW_SYMBOLS", window_size)
        assert cross_entropies([model], texts)[0][:, 0] == pytest.approx(
            [np.mean(text_bits or 0) for text_bits in bits]
        )


def test_conditional_probabilities_sum_to_one():
    ngrams = np.column_stack(
        [np.full(0x110000, ord("t")), np.full(0x110000, ord("h")), np.arange(0x110000)]
    )
    assert fit_ngram_model("the thin thread then", 3).probabilities(
        ngrams.astype(np.uint32)
    ).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    report = queries.document_languages(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in report) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        > 0.9
    )
    assert np.mean([row.rejected for row in report]) < 0.03


def test_rejects_unknown_languages_and_texts_without_letters(spark, labelled):
    rng = random.Random(9)
    identifier = LanguageIdentifier.fit(labelled)
    assert identifier.languages == ["aa", "bb"]
    known_language_rows = [
        (None, generate_text(rng, 30_000, "aa")),
        (1, "Schung KEITE"),
        (1, "Schung KEITE"),
    ]
    docs_df = create_corpus_df(
        spark,
        [
            *known_language_rows,
            (2, None),
            (3, ""),
            (4, "42 %% 😀"),
            (5, generate_text(rng, 50, "cc")),
        ],
    )
    predictions = {
        row.doc_id: (row.lang_pred, row.rejected)
        for row in identifier.identify(docs_df).collect()
    }
    assert predictions.pop(5)[1]
    assert predictions == {
        None: ("aa", False),
        1: ("bb", False),
        2: ("und", True),
        3: ("und", True),
        4: ("und", True),
    }

    retained_rows = identifier.keep_recognised(
        with_conflicting_columns(docs_df)
    ).collect()
    assert_conflicting_columns_preserved(retained_rows)
    assert_same_rows([row[:2] for row in retained_rows], known_language_rows)


def test_models_respect_max_ngrams(labelled):
    models = LanguageIdentifier.fit(
        labelled, TrainingConfig(sample_characters=20_000, max_ngrams=300)
    ).models
    assert len(models) == 2
    assert 0 < sum(len(model.orders[-1].grams) for model in models) <= 300


def test_empty_training_set_predicts_und_and_rejects_only_texts_without_letters(spark):
    predictions_df = LanguageIdentifier.fit(
        create_corpus_df(spark, [], LABELLED_SCHEMA)
    ).identify(create_corpus_df(spark, [(1, "word"), (2, "7")]))
    assert_same_rows(
        predictions_df.drop("text"),
        [(1, "und", 0.0, None, False), (2, "und", 0.0, None, True)],
    )

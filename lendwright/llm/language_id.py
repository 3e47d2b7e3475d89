"""Language identification using one character n-gram model per language, with calibrated confidence and rejection.

The models are fitted on a bounded sample of labelled documents, and 20% of that sample is held out for calibration.
Each full text is then assigned the language with the lowest cross-entropy (bits per character), without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from lendwright.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    numbers,
    rebatch_by_text_bytes,
)
from lendwright.llm.bloom import Store
from lendwright.llm.columns import text, unique_column_name
from lendwright.llm.kneser_ney import KneserNey, character_ngrams, cross_entropies
from lendwright.operators.sizing import broadcast_if_small
from lendwright.scratch import Scratch

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_LETTER = r"\p{L}"
_CHARACTERS_PER_ROW = 64
_SHORT_TEXT_CHARACTERS = 100
_TEMPERATURES = np.geomspace(0.05, 50, 61)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the language models.

    Attributes:
        order: Number of characters per n-gram.
        sample_characters: Character budget for the training sample, split equally across languages. Whole documents
            are sampled by a hash of their text, at the rate expected to fill each language's budget.
        max_ngrams: Maximum number of n-grams across all languages, which bounds the size of the broadcast models. If
            the sample has more, the least frequent are pruned.
        false_rejection_rate: Maximum fraction of a language's holdout documents that its threshold may reject.
        min_margin_bits: Minimum margin between a language's median bits per character and its rejection threshold,
            so that a very uniform or very small sample does not make the threshold too strict.
    """

    order: int = 4
    sample_characters: int = 16_000_000
    max_ngrams: int = 2_000_000
    false_rejection_rate: float = 0.01
    min_margin_bits: float = 1.0


@dataclass(frozen=True)
class Calibration:
    """Per-language median cross-entropy and rejection margin, plus the softmax temperature."""

    usual_bits: np.ndarray
    margins: np.ndarray
    temperature: float

    @classmethod
    def fit(
        cls,
        bits: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig,
    ) -> "Calibration":
        """Calibrate on holdout scores. A language with no correctly classified holdout document never rejects."""
        predicted = bits.argmin(1)
        medians = np.zeros(bits.shape[1])
        margins = np.full(bits.shape[1], np.inf)
        for language in np.unique(labels[predicted == labels]):
            is_correct = (labels == language) & (predicted == language)
            medians[language] = np.median(bits[is_correct, language])
            excess = _scaled_excess_bits(
                bits[is_correct, language] - medians[language], lengths[is_correct]
            )
            threshold = np.quantile(
                excess, 1 - training.false_rejection_rate, method="higher"
            )
            margins[language] = max(threshold, training.min_margin_bits)

        def brier_score(temperature: float) -> float:
            return np.sum(
                (_confidence(bits, lengths, temperature) - (predicted == labels)) ** 2
            )

        return cls(medians, margins, min([1.0, *_TEMPERATURES], key=brier_score))

    def rejects(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        predicted = bits.argmin(1)
        return (
            _scaled_excess_bits(bits.min(1) - self.usual_bits[predicted], lengths)
            > self.margins[predicted]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier with one model per language. Languages are sorted in code point order."""

    languages: list[str]
    models: list[KneserNey]
    calibration: Calibration | None

    @classmethod
    def fit(
        cls, labelled: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns only. Rows with no label or no letters are ignored."""
        with Scratch(labelled.sparkSession) as scratch:
            sample = _sample_training_data(
                labelled, training.sample_characters, scratch.store
            )
            models = _fit_models(
                sample.filter("NOT held_back"), training, scratch.store
            )
            if not models:
                return cls([], [], None)
            holdout_scores = _score_holdout(sample.filter("held_back"), models)
        return cls(
            list(models),
            list(models.values()),
            Calibration.fit(*holdout_scores, training),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace four prediction columns, computed only from each row's full ``text``.

        ``lang_pred`` is the best-scoring language (the first on a tie) and ``cross_entropy`` is its bits per character.
        ``rejected`` is true if the text exceeds that language's threshold. ``score`` is the calibrated confidence from
        0 to 1, and 0 for a rejected text. A text that is NULL or has no letters is ``und`` and rejected. If no model
        was fitted, all texts are ``und`` and only NULL or letterless ones are rejected. Empty input returns no rows.
        """
        pred_schema = StructType.fromDDL(_PREDICTION_SCHEMA)
        letter_col = unique_column_name(docs, "has_letter")
        input_df = docs.drop(*pred_schema.names)
        broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batches(batches: Batches) -> Iterator[Columns]:
            for batch in rebatch_by_text_bytes(batches):
                predicted = broadcast.value.predict(
                    batch["text"].fill_null("").to_pylist(), numbers(batch, letter_col)
                )
                yield dict(zip(batch.column_names, batch.columns)) | predicted

        flagged = input_df.withColumn(letter_col, text().rlike(_LETTER))
        return map_batches(
            flagged, predict_batches, StructType([*input_df.schema, *pred_schema])
        )

    def keep_recognised(self, docs: DataFrame) -> DataFrame:
        """Return the documents that ``identify`` does not reject, with all columns unchanged."""
        payload_col = unique_column_name(docs, "other_columns")
        packed = docs.select(
            "text", struct("*").withField("text", lit("")).alias(payload_col)
        )
        accepted = self.identify(packed).filter("NOT rejected")
        return accepted.select(
            col(payload_col).withField("text", col("text")).alias("row")
        ).select("row.*")

    def predict(self, texts: list[str], has_letter: np.ndarray) -> Columns:
        """Compute the prediction columns of ``identify`` for one batch."""
        if self.calibration is None:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
            return {name: [value] * len(texts) for name, value in defaults.items()} | {
                "rejected": ~has_letter
            }
        bits, lengths = cross_entropies(self.models, texts)
        rejected = ~has_letter | self.calibration.rejects(bits, lengths)
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(self.languages, object)[bits.argmin(1)],
                UNDETERMINED,
            ),
            "score": np.where(
                rejected, 0, _confidence(bits, lengths, self.calibration.temperature)
            ),
            "cross_entropy": pc.if_else(has_letter, bits.min(1), None),
            "rejected": rejected,
        }


def _scaled_excess_bits(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scale down the excess bits per character for short texts, whose mean has higher variance."""
    return excess_bits * np.sqrt(lengths / (lengths + _SHORT_TEXT_CHARACTERS))


def _confidence(
    bits: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return the softmax probability of the best-scoring language.

    Characters are not independent, so the logits scale with the square root of the text length.
    """
    logit_gaps = (bits - bits.min(1, keepdims=True)) * np.sqrt(lengths)[:, None]
    return 1 / np.exp2(-logit_gaps / temperature).sum(1)


def _sample_training_data(
    labelled: DataFrame, character_budget: int, store: Store
) -> DataFrame:
    """Return a sample with columns ``lang``, ``text`` and ``held_back``.

    Each language's document with the lowest sampling hash is always in the training split.
    """
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    eligible = labelled.select(col("lang").cast("string").alias("lang"), text()).filter(
        "lang IS NOT NULL"
    )
    eligible = eligible.filter(col("text").rlike(_LETTER)).withColumn(
        "draw", uniform_hash
    )
    size = F.sum(length("text") + _CHARACTERS_PER_ROW).alias("size")
    language_sizes = store(
        eligible.groupBy("lang").agg(size, F.min("draw").alias("lowest"))
    )
    language_budget = character_budget / max(language_sizes.count(), 1)
    is_sampled = col("draw") <= greatest(language_budget / col("size"), "lowest")
    sampled = eligible.join(broadcast_if_small(language_sizes), "lang").filter(
        is_sampled
    )
    is_holdout = (pmod(F.hash("text"), lit(5)) == 0) & (col("draw") > col("lowest"))
    deduplicated = sampled.select(
        "lang", "text", is_holdout.alias("held_back")
    ).distinct()
    return store(
        deduplicated.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    )


def _fit_models(
    sample: DataFrame, training: TrainingConfig, store: Store
) -> dict[str, KneserNey]:
    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_bytes(batches):
            for language in batch["lang"].unique():
                texts = (
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
                )
                for distinct, codes, _ in character_ngrams(texts, training.order):
                    ngrams = to_list_array(
                        distinct.ravel(), training.order * np.arange(len(distinct) + 1)
                    )
                    yield {
                        "lang": [language.as_py()] * len(distinct),
                        "gram": ngrams,
                        "seen": np.bincount(codes),
                    }

    partial_counts = map_batches(
        sample, count_ngrams, "lang string, gram array<int>, seen long"
    )
    counts = store(
        partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    )
    frequent = counts.filter(
        col("seen") > _find_pruning_threshold(counts, training.max_ngrams)
    ).toArrow()

    def build_model(language: str) -> KneserNey:
        language_counts = frequent.filter(pc.equal(frequent["lang"], language))
        ngrams = (
            pc.list_flatten(language_counts["gram"])
            .to_numpy()
            .astype(np.uint32)
            .reshape(-1, training.order)
        )
        return KneserNey(ngrams, language_counts["seen"].to_numpy())

    return {
        language: build_model(language)
        for language in sorted(frequent["lang"].unique().to_pylist())
    }


def _find_pruning_threshold(counts: DataFrame, max_ngrams: int) -> int:
    """Return the lowest frequency that at most ``max_ngrams`` n-grams exceed.

    The sample size bounds the number of distinct frequencies collected to the driver.
    """
    cumulative_ngrams = 0
    for frequency, num_ngrams in sorted(
        counts.groupBy("seen").count().collect(), reverse=True
    ):
        cumulative_ngrams += num_ngrams
        if cumulative_ngrams > max_ngrams:
            return frequency
    return 0


def _score_holdout(
    holdout: DataFrame, models: dict[str, KneserNey]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the cross-entropies, text lengths and language indices for the holdout split of the bounded sample."""
    broadcast = holdout.sparkSession.sparkContext.broadcast(list(models.values()))
    language_to_index = {language: index for index, language in enumerate(models)}

    def score(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_bytes(batches):
            bits, lengths = cross_entropies(broadcast.value, batch["text"].to_pylist())
            labels = [
                language_to_index.get(language, -1)
                for language in batch["lang"].to_pylist()
            ]
            yield {"bits": bits.tolist(), "length": lengths, "label": labels}

    scores = (
        map_batches(holdout, score, "bits array<double>, length long, label long")
        .filter("label >= 0")
        .toArrow()
    )
    broadcast.destroy()
    bits = pc.list_flatten(scores["bits"]).to_numpy().reshape(-1, len(models))
    return bits, scores["length"].to_numpy(), scores["label"].to_numpy()

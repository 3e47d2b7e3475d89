"""Predefined reports. Each runs one corpus operator with default settings on a full table in a Parquet folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    log10,
    raise_error,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from lendwright.llm.columns import doc_id, select_id_and_text, text, word_count
from lendwright.llm.decontamination import find_contamination
from lendwright.llm.exact_dedup import find_exact_duplicates
from lendwright.llm.language_id import LanguageIdentifier
from lendwright.llm.mixing import Mix, source_targets, with_targets
from lendwright.llm.near_dedup import find_near_duplicates
from lendwright.llm.ppm import PpmModel
from lendwright.llm.secret_scan import (
    BASE_RULES,
    EXAMPLE,
    LIVE,
    find_secrets,
    with_secrets,
)
from lendwright.llm.sharded_counts import score_documents
from lendwright.llm.span_dedup import COUNT_COLUMNS, remove_repeated_spans
from lendwright.llm.unigram import UnigramModel
from lendwright.llm.warc import read_warc, write_warc
from lendwright.scratch import new_scratch_path, stored
from lendwright.sources.tables import ParquetFolder


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical document and the size of the exact-duplicate group for each document."""
    return find_exact_duplicates(_read_documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and match location."""
    contamination = find_contamination(
        _read_documents(spark, folder), ParquetFolder(spark, folder).read("benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under byte-level PPM and a unigram baseline, trained on 6 of 7 folds."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(2, folds=7)
    baseline = UnigramModel(docs.filter(~held_out))
    model = PpmModel(docs.filter(~held_out))
    return score_documents(docs, [baseline, model]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-col("score") / log10(lit(2)) / col("n_symbols")).alias("bits_per_byte"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus and return each document's remaining text and removal counts."""
    return remove_repeated_spans(
        _read_documents(spark, folder).select("doc_id", "text")
    ).select("doc_id", *COUNT_COLUMNS, "text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first document in its connected component of near duplicates."""
    return find_near_duplicates(_read_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back and return each record's metadata. An invalid record fails the job."""
    warc_path = new_scratch_path(spark)
    headers = col("headers")
    write_warc(ParquetFolder(spark, folder).read("pages"), warc_path)
    validated_type = when(col("error").isNull(), col("record_type")).otherwise(
        raise_error(col("error"))
    )
    return read_warc(
        spark, warc_path, columns=["record_type", "headers", "payload_bytes", "error"]
    ).select(
        headers["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        validated_type.alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using models trained on the labels from 2 of 3 folds."""
    docs = _read_documents(spark, folder)
    held_out = _in_fold(1, folds=3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(
        select_id_and_text(docs)
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized data mix, with its source's size and target."""
    doc_sizes = stored(
        _read_documents(spark, folder).select(
            doc_id(), "source", word_count(text()).alias("size")
        )
    )
    targets = source_targets(doc_sizes)
    copy_counts = Mix.balance(doc_sizes, {"source": targets}).with_copies(
        doc_sizes, col("size")
    )
    return with_targets(copy_counts, targets, "source").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "source",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, treating the document as a repository and its source as the owner."""
    docs = _read_documents(spark, folder)
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_secrets(select_id_and_text(docs), find_secrets(docs)).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_secrets("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ParquetFolder(spark, folder).read("documents")


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)

"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Intermediate results are
materialized as Parquet, so losing an executor recomputes at most part of one stage. All stages preserve input columns,
regardless of name, and return empty output for empty input. See the operators for NULL, tie and duplicate handling.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from lendwright.llm.columns import doc_id, text, unique_column_name, word_count
from lendwright.llm.decontamination import decontaminate
from lendwright.llm.exact_dedup import drop_exact_duplicates
from lendwright.llm.language_id import LanguageIdentifier
from lendwright.llm.mixing import Mix, source_targets
from lendwright.llm.near_dedup import drop_near_duplicates
from lendwright.scratch import Scratch, stored
from lendwright.session import build_session
from lendwright.sources.tables import ParquetFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the document labels and drop texts with no recognised language or no letters."""
    return LanguageIdentifier.fit(docs).keep_recognised(docs)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each connected component."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table and remove benchmark passages from the rest.

    If ``n_chars`` is present, it is reduced by the number of characters removed.
    """
    benchmark = ParquetFolder(spark, sf_dir).read("benchmark")
    if "n_chars" not in docs.columns:
        return decontaminate(docs, benchmark)
    orig_length_col = unique_column_name(docs, "length_before")
    cleaned = decontaminate(docs.withColumn(orig_length_col, length(text())), benchmark)
    return cleaned.withColumn(
        "n_chars", col("n_chars") - (col(orig_length_col) - length(text()))
    ).drop(orig_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word count. ``epoch`` indexes the copies of a document."""
    num_words = word_count(text())
    with Scratch(spark) as scratch:
        doc_sizes = scratch.store(
            docs.select(doc_id(), "source", num_words.alias("size"))
        )
        return Mix.balance(doc_sizes, {"source": source_targets(doc_sizes)}).apply(
            docs, num_words
        )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix by running all stages on a folder's ``documents`` table."""
    docs = ParquetFolder(spark, sf_dir).read("documents")
    *initial_stages, last_filter, mix_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in initial_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        cleaned = stored(last_filter(spark, docs, sf_dir))
    return mix_stage(spark, cleaned, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from lendwright.llm import bloom
from lendwright.llm.arrays import merge_intervals
from lendwright.llm.batches import rebatch_by_group
from lendwright.llm.bloom import BloomFilter
from lendwright.llm.components import connected_components
from lendwright.llm.joins import with_group_totals
from lendwright.llm.words import ALPHANUMERIC_BYTES, NON_WHITESPACE_BYTES, Words
from lendwright.scratch import stored
from tests.llm.support import find_connected_components, create_corpus_df, tokenize
from tests.support import rows_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbZ09_é😀 \t\n\x00.-", max_size=40), min_size=2, max_size=8
)


@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_and_hashes_uniquely_identify_words(texts):
    patterns = {
        NON_WHITESPACE_BYTES: r"[^\x20\x09-\x0D]+",
        ALPHANUMERIC_BYTES: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for byte_table, pattern in patterns.items():
        words = Words.of(pa.array(texts, pa.string()).slice(1), byte_table)
        expected = [tokenize(text, pattern) for text in texts[1:]]
        actual = [word.decode() for word in words.strings().to_pylist()]
        assert actual == sum(expected, [])
        assert np.diff(words.offsets).tolist() == [len(tokens) for tokens in expected]
        assert (
            len(set(zip(actual, words.hashes())))
            == len(set(actual))
            == len(set(words.hashes()))
        )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_intervals_preserves_coverage_without_overlap(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    covered = [
        point
        for start, end in zip(*merge_intervals(starts, starts + lengths))
        for point in range(start, end)
    ]
    assert covered == sorted(
        {point for start, length in intervals for point in range(start, start + length)}
    )


def test_rebatch_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3], [4, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ] == [[1], [2, 2, 2], [3], [4, 4]]


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    skewed_value_expr = "CASE WHEN id < 20000 THEN -1 WHEN id < 22000 THEN id DIV 2 ELSE id END AS value"
    df = spark.range(60_000).selectExpr(skewed_value_expr)
    key_hash = xxhash64("value")
    candidates_df, unique_df = BloomFilter.of_repeats(df, key_hash).split(df, key_hash)
    assert candidates_df.where("value < 22000").count() == 22_000
    assert 0.97 * 38_000 < unique_df.count() == 60_000 - candidates_df.count()


def test_saturated_bloom_filter_respects_size_limit_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_WORDS", 8)
    keys_df = spark.range(5000)
    saturated_filter = BloomFilter.of(keys_df, xxhash64("id"))
    assert saturated_filter.words.count() == 8
    assert saturated_filter.passing(keys_df, xxhash64("id")).count() == 5000


def test_group_totals_distribute_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(9000).selectExpr("id", "if(id < 6000, 0, id) AS key")
    joined_df = with_group_totals(df, ["key"], "id", size=count("*")).withColumn(
        "task", spark_partition_id()
    )
    result = joined_df.toPandas()
    assert result.groupby("size").size().to_dict() == {1: 3000, 6000: 6000}
    assert result.groupby("task").size().max() < 3000


def test_connected_components_handles_long_chain_star_and_isolated_pairs(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows_of(
        connected_components(
            create_corpus_df(spark, edges, "one long, other long"), stored
        )
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )

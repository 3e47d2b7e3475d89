import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from lendwright.llm import near_dedup, queries
from lendwright.llm.minhash import MinHash
from lendwright.llm.near_dedup import find_near_duplicates
from lendwright.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_corpus_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows


def get_shingles(text):
    words = tokenize(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def deduplicate_brute_force(texts):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}

    def meets_jaccard_threshold(left, right):
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    components = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if meets_jaccard_threshold(*map(shingles.get, pair))
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingles
    ]


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_report_matches_brute_force(spark, sample_folder):
    expected = deduplicate_brute_force(
        {row["doc_id"]: row["text"] for row in read_rows(sample_folder, "documents")}
    )
    assert sum(not is_retained for *_, is_retained in expected) > 80
    assert_same_rows(queries.near_duplicates(spark, sample_folder), expected)


def test_groups_exceeding_block_size_match_brute_force(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(2)
    original = generate_text(rng, 120)
    near_threshold_variants = [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)
    ]
    two_hop_variants = [
        apply_random_edits(rng, text, 2) for text in near_threshold_variants[:60]
    ]
    chain = [make_numbered_words(start, start + 100) for start in range(0, 300, 10)]
    boundary_cases = [
        make_numbered_words(1000, 1034),
        make_numbered_words(1000, 1044),
        make_numbered_words(2000, 2033),
        make_numbered_words(2000, 2044),
    ]
    texts = [
        *near_threshold_variants,
        *two_hop_variants,
        *chain,
        *boundary_cases,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(create_corpus_df(spark, enumerate(texts, -50)))
    assert_same_rows(
        find_near_duplicates(docs_df),
        deduplicate_brute_force(dict(enumerate(texts, -50))),
    )


def test_null_ids_are_retained_and_duplicate_rows_share_a_component(spark):
    text = make_numbered_words(0, 50)
    similar_text = make_numbered_words(0, 51)
    report_df = find_near_duplicates(
        create_corpus_df(
            spark, [(None, text), (2, similar_text), (2, similar_text), (1, text)]
        )
    )
    assert_same_rows(
        report_df,
        [
            (None, 46, None, True),
            (2, 47, 1, False),
            (2, 47, 1, False),
            (1, 46, 1, True),
        ],
    )


def test_compacts_intermediate_tables_for_small_corpus(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(near_dedup, "_WORTHWHILE_COMPACTION", 0)
    parallelism = spark.sparkContext.defaultParallelism
    with Scratch(spark) as scratch:
        compacted_df = near_dedup._make_compacting_store(scratch, documents=1000)(
            spark.range(1000, numPartitions=5 * parallelism)
        )
        assert len(compacted_df.inputFiles()) <= parallelism
        assert sorted(row.id for row in compacted_df.collect()) == list(range(1000))


def test_minhash_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash = MinHash()

    def run_candidate_filters(overlap):
        texts = [
            make_numbered_words(1000 * pair, 1000 * pair + 4 + size)
            for pair in range(400)
            for size in (overlap, 100)
        ]
        band_keys, signatures = minhash.sketch(minhash.shingle_sets(pa.array(texts)))
        posterior_test = minhash.posterior_test(
            pa.record_batch({"signature": [row.tobytes() for row in signatures]})
        )
        return (band_keys[::2] == band_keys[1::2]).any(1), posterior_test(
            np.arange(0, 800, 2), np.arange(1, 800, 2)
        )

    assert all(passed.all() for passed in run_candidate_filters(overlap=75))
    assert not run_candidate_filters(overlap=45)[1].any()


def test_lower_miss_probability_uses_more_bands_and_prunes_less():
    low_recall = MinHash(miss_probability=0.01)
    high_recall = MinHash(miss_probability=1e-9)
    assert low_recall.bands < high_recall.bands
    assert all(
        strict_min > lenient_min
        for strict_min, lenient_min in zip(
            low_recall.least_matches, high_recall.least_matches
        )
    )

"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Sketch every text. Texts with identical shingle sets are linked immediately, and one representative is searched.
2. Compare the signatures of documents that share a band, and prune pairs that are unlikely to be similar.
3. Group documents into candidate components using the remaining pairs. Only then are texts shuffled, each to a single
   component, where the pairs are verified on their full shingle sets.
4. Compute the connected components of the verified edges.

Buckets and candidate components have no size cap, and their pairs are never materialised: see ``linking``.
"""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
)

from lendwright.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    rebatch_by_text_bytes,
)
from lendwright.llm.bloom import Store
from lendwright.llm.columns import doc_id, select_id_and_text
from lendwright.llm.components import connected_components
from lendwright.llm.joins import filter_by_group_totals, join_sparse, with_group_totals
from lendwright.llm.linking import find_spanning_edges
from lendwright.llm.minhash import MinHash
from lendwright.scratch import Scratch, stored

BLOCK_DOCUMENTS = 1000
SHINGLES_PER_BLOCK = 1_000_000
DOCUMENTS_PER_FILE = 100_000

_WORTHWHILE_COMPACTION = 4


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per document.

    A text that is NULL or has no words never matches. Neither does a row with a NULL id, which is kept. Rows with a
    duplicate id are each returned and share a component. Other columns are ignored, and empty input returns no rows.
    Long texts are compared in full, using memory proportional to their length.
    """
    texts = select_id_and_text(docs)
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(texts, minhash))
        store = _make_compacting_store(scratch, sketches.count())
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        identical_edges = store(_link_identical_shingle_sets(valid_sketches, store))
        candidates = _find_lsh_candidates(
            join_sparse(valid_sketches, doc_id(), identical_edges, "left_anti"), store
        )
        bucket_members = candidates.select("doc_id", "signature", inline("buckets"))
        bucket_members = bucket_members.withColumn("weight", lit(1 / BLOCK_DOCUMENTS))
        candidate_edges = find_spanning_edges(
            bucket_members, minhash.posterior_test, store
        )

        component_members = _group_candidates_by_component(
            candidates, connected_components(candidate_edges, store)
        )
        members_with_text = join_sparse(
            texts, doc_id(), store(component_members), "inner"
        )
        verified_edges = find_spanning_edges(
            members_with_text, minhash.exact_test, store
        )

        components = connected_components(verified_edges.union(identical_edges), store)
        labelled = join_sparse(
            sketches.select("doc_id", "n_shingles"), doc_id(), components
        )
        result_cols = {
            "component_id": coalesce("component_id", "doc_id"),
            "kept": col("component_id").isNull(),
        }
        return stored(labelled.withColumns(result_cols))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Rows with the same id are kept or dropped together.
    """
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    )
    return join_sparse(docs, doc_id(), duplicate_ids, "left_anti")


def _make_compacting_store(scratch: Scratch, documents: int) -> Store:
    """Return a store for narrow intermediate tables that scales the file count with the corpus, at least one per core.

    The search writes about twenty such tables. When the number of shuffle partitions far exceeds the target file
    count, writing and opening one small file per partition costs more than an extra repartition. No compaction is
    needed when adaptive query execution already coalesces small partitions.
    """
    spark = scratch.spark
    aqe_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    num_files = max(
        documents // DOCUMENTS_PER_FILE, spark.sparkContext.defaultParallelism
    )
    coalescing_enabled = all(spark.conf.get(key).lower() == "true" for key in aqe_keys)
    if (
        coalescing_enabled
        or int(spark.conf.get("spark.sql.shuffle.partitions"))
        < _WORTHWHILE_COMPACTION * num_files
    ):
        return scratch.store
    return lambda df: scratch.store(df.repartition(num_files))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_bytes(batches):
            sets = minhash.shingle_sets(batch["text"])
            band_keys, signatures = minhash.sketch(sets)
            yield {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "band_keys": to_list_array(
                    band_keys.ravel(), minhash.bands * np.arange(len(batch) + 1)
                ),
                "signature": [signature.tobytes() for signature in signatures],
            }

    schema = "doc_id long, n_shingles long, set_digest binary, band_keys array<long>, signature binary"
    return map_batches(texts, sketch_batches, schema)


def _link_identical_shingle_sets(sketches: DataFrame, store: Store) -> DataFrame:
    """Return an edge from each duplicate document to the smallest ``doc_id`` with the same shingle set."""
    digests = sketches.select("doc_id", "set_digest")
    has_duplicates = col("first") < col("last")
    id_bounds = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    duplicates = filter_by_group_totals(
        digests, ["set_digest"], "doc_id", has_duplicates, store, **id_bounds
    )
    return duplicates.filter("doc_id > first").select("doc_id", "first")


def _find_lsh_candidates(sketches: DataFrame, store: Store) -> DataFrame:
    """Return documents that share an LSH band, each with its shared ``buckets`` and their total size, ``partners``."""
    doc_bands = sketches.select("doc_id", explode("band_keys").alias("group"))
    shared = filter_by_group_totals(
        doc_bands,
        ["group"],
        "doc_id",
        col("members") > 1,
        store,
        members=count("*"),
        leader=F.min("doc_id"),
    )
    bucket = struct(
        "group", "leader", ceil(col("members") / BLOCK_DOCUMENTS).alias("blocks")
    )
    buckets = shared.groupBy("doc_id").agg(
        collect_set(bucket).alias("buckets"), F.sum("members").alias("partners")
    )
    return store(
        join_sparse(
            sketches.select("doc_id", "n_shingles", "signature"),
            doc_id(),
            store(buckets),
            "inner",
        )
    )


def _group_candidates_by_component(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Group connected documents by component, choosing the one with the most band collisions as the leader.

    The leader is usually the original that the others were derived from, so most of them link to it.
    """
    roots = components.select("component_id", "component_id").distinct()
    members = candidates.drop("buckets").join(
        components.union(roots).toDF("doc_id", "group"), "doc_id"
    )
    weight = greatest(col("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / BLOCK_DOCUMENTS))
    return with_group_totals(
        members.withColumn("weight", least(weight, lit(1.0))),
        ["group"],
        "doc_id",
        blocks=ceil(F.sum("weight")),
        leader=max_by("doc_id", struct("partners", "doc_id")),
    ).select("doc_id", "group", "leader", "weight", "blocks", "signature")

"""Two-pass exact deduplication using a Bloom filter and only native DataFrame functions.

The first pass inserts every text hash into a counting Bloom filter to find duplicate candidates. The second pass
shuffles only the candidate rows and compares them by SHA-256; all other rows bypass the shuffle.

Texts are compared after collapsing each run of ASCII whitespace to one space. NULL equals the empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    min_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from lendwright.llm.bloom import BloomFilter
from lendwright.llm.columns import doc_id, normalize_whitespace, text
from lendwright.llm.joins import with_group_totals
from lendwright.scratch import stored


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The smallest id in each duplicate group is kept. A row with a NULL id is kept only if all ids in its group are NULL.
    Rows that share an id are each counted and reported. Other columns are ignored, and empty input returns no rows.
    """
    digests = stored(docs.select(doc_id(), _text_digest().alias("digest")))
    key_hash = xxhash64("digest")
    candidates, unique = BloomFilter.of_repeats(digests, key_hash).split(
        digests, key_hash
    )
    verified = with_group_totals(
        candidates, ["digest"], "doc_id", keep_id=F.min("doc_id"), group_size=count("*")
    )
    singletons = unique.withColumns({"keep_id": col("doc_id"), "group_size": lit(1)})
    return verified.unionByName(singletons).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ``doc_id`` and leaving its columns unchanged.

    NULL ids sort last. Exactly one row is kept on ties, including fully duplicated rows. Empty input returns no
    rows.
    """
    key_hash = xxhash64(normalize_whitespace(text()))
    candidates, unique = BloomFilter.of_repeats(docs, key_hash).split(docs, key_hash)
    sort_key = struct(col("doc_id").isNull(), "doc_id")
    deduped = candidates.groupBy(_text_digest().alias("digest")).agg(
        min_by(struct("*"), sort_key).alias("first")
    )
    return unique.union(deduped.select("first.*"))


def _text_digest() -> Column:
    return unhex(sha2(normalize_whitespace(text()), 256))

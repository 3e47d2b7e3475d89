"""Detect credentials and distinguish live ones from examples by owner count, using only DataFrame functions.

Candidates are matched by regex. Only their SHA-256 hashes are passed downstream, so no intermediate table or result
contains a secret. Distinct repositories and owners are counted per hash across the corpus: a value with many owners is
assumed to be copied from documentation, while a random-looking value with one owner is probably a live credential.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
)

from lendwright.functions.scalar import column
from lendwright.llm.columns import replace_spans, row_key, text, unique_column_name
from lendwright.llm.joins import join_sparse, with_group_totals
from lendwright.scratch import Scratch, stored

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
EXAMPLE_OWNERS = 5

_PLACEHOLDER_WORDS = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|x{5}|0{8}|12345678"
_MIN_ENTROPY_BITS = 2.5


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret: the leftmost, non-overlapping matches of ``lead`` followed by ``value``.

    Attributes:
        value: Regex for the secret itself. Neither pattern may contain capturing groups.
        min_length: Minimum value length. Shorter matches are dropped, but the text they consumed is not rescanned.
        needs_owner: Whether to report only candidates classified as live, for patterns prone to false positives.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    needs_owner: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/=\s]{64,}",
        lead=r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----",
    ),
    SecretRule(
        "url_password",
        r"[^\s/@]{8,256}(?=@)",
        lead=r"://[^\s/:@]{1,256}:",
        needs_owner=True,
    ),
    SecretRule("opaque_token", r"[A-Za-z0-9+_-]{24,}", needs_owner=True),
)


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    rules: Sequence[SecretRule] = RULES,
    min_example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """Scan the full text of each document and return one row per finding.

    NULL text has no findings, and empty input returns no rows. NULL counts as a distinct owner or repository,
    repositories are scoped to their owner, and duplicate rows count once. Other columns are ignored.

    Returns:
        ``doc_id`` and ``kind``; the match's ``start`` and exclusive ``end`` and the secret's ``value_start``, in code
        points; ``secret_sha256``, ``n_repositories`` and ``n_owners``; and ``verdict``: 'example' for at least
        ``min_example_owners`` owners, otherwise 'placeholder' if the value does not look random, 'live' for one owner
        and 'shared' for several. ``key`` and ``rule`` are used by ``with_secrets``.
    """
    ownership_cols = [
        struct(column(name).cast("string").alias("name"))
        for name in (owner_col, repository_col)
    ]
    keyed_docs = docs.select(
        row_key().alias("key"),
        ownership_cols[0].alias("owner"),
        ownership_cols[1].alias("repository"),
        text(),
    )
    count_aggs = {
        "n_repositories": count_distinct("owner", "repository"),
        "n_owners": count_distinct("owner"),
    }
    verdict = (
        when(col("n_owners") >= min_example_owners, EXAMPLE)
        .when(~col("looks_random"), PLACEHOLDER)
        .when(col("n_owners") == 1, LIVE)
        .otherwise(SHARED)
    )
    kind = _lookup_by_rule([rule.kind for rule in rules])
    needs_owner = _lookup_by_rule([rule.needs_owner for rule in rules])
    output_cols = (
        "start",
        "end",
        "value_start",
        "secret_sha256",
        *count_aggs,
        verdict.alias("verdict"),
        "key",
        "rule",
    )
    with Scratch(docs.sparkSession) as scratch:
        candidates = with_group_totals(
            scratch.store(_find_candidates(keyed_docs, rules)),
            ["secret_sha256"],
            "key",
            **count_aggs,
        )
        findings = candidates.filter(~needs_owner | (verdict == LIVE))
        return stored(
            findings.select("key.doc_id", kind.alias("kind"), *output_cols).distinct()
        )


def with_secrets(
    docs: DataFrame, findings: DataFrame, output_col: str = "secrets"
) -> DataFrame:
    """Add or replace ``output_col`` with each document's findings, sorted by start offset and then by rule order."""
    finding = struct("start", "rule", "end", "kind", "verdict")
    findings_by_doc = stored(
        findings.groupBy("key").agg(sort_array(collect_list(finding)).alias(output_col))
    )
    return join_sparse(docs.drop(output_col), row_key(), findings_by_doc).withColumn(
        output_col, coalesce(output_col, array())
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each live or shared secret with ``marker``. Overlapping findings are merged into a single marker."""
    temp_col = unique_column_name(docs, "secrets")
    findings_to_redact = findings.filter(col("verdict").isin(LIVE, SHARED)).withColumn(
        "start", col("value_start")
    )
    annotated_docs = with_secrets(docs, findings_to_redact, temp_col)

    def merge_span(acc: Column, finding: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        extended_span = last_span.withField(
            "end", greatest(last_span["end"], finding["end"])
        )
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_span)
        appended = array_append(
            acc, struct(finding["start"].alias("start"), finding["end"].alias("end"))
        )
        return when(finding["start"] <= last_span["end"], merged).otherwise(appended)

    spans = aggregate(
        temp_col, array().cast("array<struct<start: int, end: int>>"), merge_span
    )
    redacted_text = replace_spans(col("text"), col(temp_col), marker)
    return (
        annotated_docs.withColumn(temp_col, spans)
        .withColumn("text", redacted_text)
        .drop(temp_col)
    )


def _find_candidates(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Find and hash candidates. Spark regexes return no offsets, so use a running sum of gap and match lengths."""
    id_cols = ["key", "owner", "repository"]
    matches_by_rule = docs.select(
        *id_cols,
        posexplode(array(*map(_extract_matches, rules))).alias("rule", "matches"),
    )
    matches = matches_by_rule.select(
        *id_cols, "rule", posexplode("matches").alias("turn", "match")
    )
    value = col("match.value")
    match_lengths = matches.select(
        *id_cols,
        "rule",
        "turn",
        *(length(f"match.{field}").alias(field) for field in ("gap", "whole", "value")),
        sha2(value, 256).alias("secret_sha256"),
        _looks_random(value).alias("looks_random"),
    ).distinct()
    end = (
        F.sum(col("gap") + col("whole"))
        .over(Window.partitionBy(*id_cols, "rule").orderBy("turn"))
        .cast("int")
    )
    match_spans = match_lengths.withColumns(
        {"start": end - col("whole"), "value_start": end - col("value"), "end": end}
    )
    is_long_enough = col("value") >= _lookup_by_rule(
        [rule.min_length for rule in rules]
    )
    return match_spans.filter(is_long_enough).drop("turn", "gap", "whole", "value")


def _extract_matches(rule: SecretRule) -> Column:
    """Extract each match and the gap before it. Most texts have no match and return NULL after a single search."""
    pattern = f"{rule.lead}({rule.value})"
    full_matches, values = (
        regexp_extract_all("text", lit(pattern), group) for group in (0, 1)
    )
    gaps = F.slice(split("text", pattern), 1, size(full_matches))
    matches = arrays_zip(
        gaps.alias("gap"), full_matches.alias("whole"), values.alias("value")
    )
    return when(col("text").rlike(pattern), matches)


def _looks_random(value: Column) -> Column:
    """Check that a value has both letters and digits, no placeholder words, and sufficient Shannon entropy."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)
    has_letters_and_digits = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return (
        has_letters_and_digits
        & ~value.rlike(_PLACEHOLDER_WORDS)
        & (entropy >= _MIN_ENTROPY_BITS)
    )


def _lookup_by_rule(values: list) -> Column:
    return lit(values)[col("rule")]

"""Format preference pairs for training, rendering the common prefix of chosen and rejected once as the prompt.

The remaining turns of each conversation become a completion, with a loss mask of 1 on the assistant's tokens. Input
with both conversations in one row is formatted without a shuffle; ``pair_turns`` builds it from two tables of turns.
"""

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lendwright.llm.arrays import counts_to_offsets
from lendwright.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    rebatch_by_rows,
)
from lendwright.llm.bloom import BloomFilter
from lendwright.llm.joins import with_group_totals
from lendwright.scratch import stored

PART_TURNS = 1024

_SIDES = ("chosen", "rejected")
# Pre-tokenization pattern for GPT-2-style byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RenderedTurn(NamedTuple):
    """A turn's text, its token ids as packed 32-bit integers, and a loss mask with one byte per token."""

    text: str
    ids: bytes
    mask: bytes


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, newline, text, ``turn_end`` and newline.

    The two markers are special tokens with the next ids after ``ranks``, a byte-level BPE vocabulary. Marker strings
    inside a message are encoded as plain text, so a message cannot inject another turn.
    """

    ranks: dict[bytes, int]
    split_pattern: str = _SPLIT_PATTERN
    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    trained_role: str = "assistant"

    @classmethod
    def load(
        cls, file_name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "ChatTemplate":
        """Load a tiktoken rank file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        next_token_id = max(self.ranks.values()) + 1
        special_tokens = {
            self.turn_start: next_token_id,
            self.turn_end: next_token_id + 1,
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=self.split_pattern,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )

    def renderer(self) -> Callable[[str, str], RenderedTurn]:
        """Return a function that renders a turn, with a loss mask of 1 on the trained role's text and end marker.

        Results are cached, so a turn that appears in both completions is tokenized once.
        """
        start_id, end_id = (
            np.uint32(self.encoding.encode_single_token(name))
            for name in (self.turn_start, self.turn_end)
        )

        def encode(text: str) -> np.ndarray:
            return self.encoding.encode_to_numpy(text, disallowed_special=())

        @cache
        def encode_prefix_and_suffix(role: str) -> tuple[np.ndarray, np.ndarray]:
            return np.append(start_id, encode(f"{role}\n")), encode("\n")

        @cache
        def render(role: str, text: str) -> RenderedTurn:
            (prefix, suffix), body = encode_prefix_and_suffix(role), encode(text)
            ids = b"".join(
                segment.tobytes() for segment in (prefix, body, end_id, suffix)
            )
            mask = (
                bytes(len(prefix))
                + bytes([role == self.trained_role]) * (len(body) + 1)
                + bytes(len(suffix))
            )
            return RenderedTurn(
                f"{self.turn_start}{role}\n{text}{self.turn_end}\n", ids, mask
            )

        return render


def collect_conversation_parts(turns: DataFrame) -> DataFrame:
    """Group a table of turns (``conv_id``, ``turn``, ``role``, ``text``) into sorted arrays.

    Turns are sorted by turn number (NULLs first), then by role and text. A NULL role becomes 'unknown' and NULL text
    becomes an empty string. Duplicate rows and rows with a NULL ``conv_id`` are dropped. Other columns are ignored, and
    empty input returns no rows.

    Returns:
        ``conv_id``, ``part`` and ``turns``. To bound row size, a conversation is split into one row per range of
        ``PART_TURNS`` turn numbers; nearly all conversations fit in one part.
    """
    turn_number = col("turn").cast("long").alias("turn")
    part = greatest(floor(turn_number / PART_TURNS), lit(0)).alias("part")
    turn = struct(turn_number, *_role_and_text(col("role"), col("text"))).alias("turn")
    valid_turns = turns.select(_conv_id(), part, turn).filter("conv_id IS NOT NULL")
    # Repartition first: map-side aggregation into arrays would not reduce the shuffle size.
    grouped = valid_turns.repartition("conv_id", "part").groupBy("conv_id", "part")
    return grouped.agg(sort_array(collect_set("turn")).alias("turns"))


def pair_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Full outer join both tables' ``collect_conversation_parts`` output as ``chosen`` and ``rejected``.

    A missing side is NULL. Shared turns must have the same turn numbers on both sides to be matched in later parts.
    """
    chosen_parts, rejected_parts = (
        collect_conversation_parts(turns) for turns in (chosen, rejected)
    )
    return chosen_parts.join(rejected_parts, ["conv_id", "part"], "full").toDF(
        "conv_id", "part", *_SIDES
    )


def split_common_prefix(pairs: DataFrame) -> DataFrame:
    """Extract the common prefix of ``chosen`` and ``rejected``, two arrays of ``role`` and ``text`` structs.

    Turns are compared by role and text. A NULL role becomes 'unknown', and a NULL text or array is treated as empty.
    Each input row produces one output row, including duplicates. If a zero-based ``part`` column splits a ``conv_id``
    across rows, the prefix ends in the first part that differs. Other columns are ignored.

    Returns:
        ``conv_id``, ``part``, and the turns of ``prompt``, ``chosen`` and ``rejected`` in that part.
    """
    prefix_length = (
        when(col("part") > col("forks_in"), 0)
        .when(col("part") == col("forks_in"), col("differs_at") - 1)
        .otherwise(size("chosen"))
    ).cast("int")
    completions = (
        F.slice(side, prefix_length + 1, size(side)).alias(side) for side in _SIDES
    )
    divergence_df = _with_first_divergent_part(_find_first_difference(pairs))
    return divergence_df.select(
        "conv_id",
        "part",
        F.slice("chosen", 1, prefix_length).alias("prompt"),
        *completions,
    )


def format_preferences(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render and tokenize the output of ``split_common_prefix`` without truncation. Empty input returns no rows.

    Returns:
        ``conv_id`` and ``part``; the text, ``<name>_turns`` and ``<name>_ids`` for each of ``prompt``, ``chosen`` and
        ``rejected``; and ``<name>_mask`` for the last two. Concatenating the prompt and a completion reproduces the
        full conversation, as both text and tokens. Identical conversations have empty completions.
    """
    broadcast_template = pairs.sparkSession.sparkContext.broadcast(template)

    def render_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_rows(batches):
            columns = {"conv_id": batch["conv_id"], "part": batch["part"]}
            render = broadcast_template.value.renderer()
            for name in ("prompt", *_SIDES):
                columns |= _render_columns(name, batch[name], render)
            yield columns

    rendered_fields = [
        f"{name} string, {name}_turns int, {name}_ids array<int>"
        for name in ("prompt", *_SIDES)
    ]
    schema = ", ".join(
        [
            "conv_id long, part long",
            *rendered_fields,
            *(f"{side}_mask array<tinyint>" for side in _SIDES),
        ]
    )
    return map_batches(split_common_prefix(pairs), render_batches, schema)


def _render_columns(
    name: str, conversations: pa.ListArray, render: Callable[[str, str], RenderedTurn]
) -> dict:
    """Return each conversation's text, turn count, token ids and loss mask as columns prefixed with ``name``."""
    roles, texts = (field.to_pylist() for field in conversations.flatten().flatten())
    turns = list(map(render, roles, texts))
    turn_counts = conversations.value_lengths()
    turn_offsets = counts_to_offsets(turn_counts.to_numpy())
    token_offsets = counts_to_offsets([len(turn.mask) for turn in turns])[turn_offsets]
    return {
        name: [
            "".join(turn.text for turn in turns[start:end])
            for start, end in pairwise(turn_offsets)
        ],
        f"{name}_turns": turn_counts,
        f"{name}_ids": to_list_array(
            np.frombuffer(b"".join(turn.ids for turn in turns), np.int32), token_offsets
        ),
        f"{name}_mask": to_list_array(
            np.frombuffer(b"".join(turn.mask for turn in turns), np.int8), token_offsets
        ),
    }


def _find_first_difference(pairs: DataFrame) -> DataFrame:
    """Normalize both sides of each part and add ``differs_at``, the 1-based index of the first mismatch (0 if none)."""

    def normalize_turns(name: str) -> Column:
        turns = transform(
            name, lambda turn: struct(*_role_and_text(turn["role"], turn["text"]))
        )
        return coalesce(turns, array()).alias(name)

    part = col("part") if "part" in pairs.columns else lit(0)
    parts = pairs.select(
        _conv_id(),
        greatest(part.try_cast("long"), lit(0)).alias("part"),
        *map(normalize_turns, _SIDES),
    )
    turns_equal = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    return parts.withColumn("differs_at", array_position(turns_equal, False))


def _with_first_divergent_part(parts: DataFrame) -> DataFrame:
    """Add ``forks_in``, each conversation's first divergent part. Only multipart conversations need a shuffle."""
    divergent_part = when(col("differs_at") > 0, col("part"))
    key_hash = xxhash64("conv_id")
    multipart_ids = stored(parts.filter("part > 0").select("conv_id").distinct())
    if multipart_ids.isEmpty():
        return parts.withColumn("forks_in", divergent_part)
    multipart_df, single_part_df = BloomFilter.of(multipart_ids, key_hash).split(
        parts.withColumn("key", struct("conv_id")), key_hash
    )
    divergence_df = with_group_totals(
        multipart_df, ["key"], "part", forks_in=F.min(divergent_part)
    )
    return divergence_df.unionByName(
        single_part_df.withColumn("forks_in", divergent_part)
    )


def _conv_id() -> Column:
    return col("conv_id").cast("long").alias("conv_id")


def _role_and_text(role: Column, text: Column) -> list[Column]:
    return [
        coalesce(role.cast("string"), lit("unknown")).alias("role"),
        coalesce(text.cast("string"), lit("")).alias("text"),
    ]

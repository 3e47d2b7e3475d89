"""Vectorised word tokenisation for batches of texts, without allocating a Python object per word.

All separators are ASCII, so the UTF-8 bytes can be split directly. Only ASCII letters are lower-cased.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lendwright.llm.arrays import (
    odd_multipliers,
    counts_to_offsets,
    concat_ranges,
    splitmix64_mix,
    segment_sums,
)
from lendwright.llm.batches import to_utf8_buffer


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_WHITESPACE_BYTES = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_BYTES = _build_byte_table(rb"[0-9a-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BY_LENGTH, _BY_POSITION = odd_multipliers(2, seed=1)


def sliding_uint64(content: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words.

    Attributes:
        content: The concatenated, lower-cased bytes of all texts.
        text_offsets: Byte offsets of the texts in ``content``.
        starts, ends: Byte range of each word in ``content``.
        offsets: Offsets of each text's words in ``starts`` and ``ends``.
    """

    content: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE_BYTES) -> "Words":
        content, text_offsets = to_utf8_buffer(texts)
        content = content.lower()
        in_word = np.frombuffer(content.translate(word_bytes), bool)
        is_boundary = np.ones(len(content) + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return cls(
            content, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        bounds = np.append(np.column_stack((self.starts, self.ends)), len(self.content))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.content)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        windows = sliding_uint64(self.content)
        lengths = self.ends - self.starts
        prefixes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64_mix(prefixes + lengths.view(np.uint64) * _BY_LENGTH)

        long_idx = np.flatnonzero(lengths > 8)
        counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, counts)
        offset = 8 * concat_ranges(np.ones_like(counts), counts)
        chunks = (
            windows[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        mixed = splitmix64_mix(chunks + offset.view(np.uint64) * _BY_POSITION)
        hashes[long_idx] = splitmix64_mix(
            hashes[long_idx] + segment_sums(mixed, counts_to_offsets(counts), np.uint64)
        )
        return hashes

    def code_points(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``content`` to code point offsets from the start of the given texts."""
        continuations = np.flatnonzero(
            np.frombuffer(self.content, np.uint8) & 0xC0 == 0x80
        )
        starts = self.text_offsets[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )

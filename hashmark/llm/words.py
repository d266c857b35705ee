"""Tokenize a batch of texts into words, stored as arrays of byte offsets, and compute their 64-bit hashes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Odd multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIX, SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTES_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * FIRST_MIX
    values = (values ^ (values >> 27)) * SECOND_MIX
    return values ^ (values >> 31)


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(lengths) - lengths)[run_indices],
    )


def join_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by a line feed, and return the bytes and the boundary offsets."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    offsets = np.frombuffer(lines.buffers()[1], np.int32, len(lines) + 1).astype(
        np.int64
    )
    return lines.buffers()[2][: offsets[-1]].to_pybytes(), offsets


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word index ``firsts[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> "Words":
        """Tokenize on ``separators``, which must include the line feed. ``lower`` lowercases ASCII letters only."""
        data, offsets = join_text_bytes(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + data.translate(word_byte_table), bool)
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        bounds = np.searchsorted(starts, offsets)
        return cls(
            data.lower() if lower else data, starts, ends, bounds[:-1], np.diff(bounds)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` as strings, or all words by default."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.string(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        word_indices, block_indices = expand_run_lengths(n_blocks)
        offsets = self.starts[word_indices] + 8 * block_indices
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(7), strides=1)
        blocks = (
            uint64_view[offsets]
            & LOW_BYTES_MASKS[np.minimum(self.ends[word_indices] - offsets, 8)]
        )
        prefix_sums = np.cumsum(mix64(mix64(blocks) + block_indices.view(np.uint64)))
        return np.diff(
            prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0)
        ) + lengths.view(np.uint64)

    def shingles(
        self, width: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, ordered by text, and the shingle count per text.

        With ``whole_if_short``, a text with at least one but fewer than ``width`` words yields a single shingle.
        """
        hashes = self.hashes
        remaining = np.repeat(self.firsts + self.counts, self.counts) - np.arange(
            len(hashes)
        )
        shingle_hashes = hashes.copy()
        for step in range(1, width):
            extended_hashes = shingle_hashes[:-step] * GOLDEN + hashes[step:]
            np.copyto(
                shingle_hashes[:-step], extended_hashes, where=remaining[:-step] > step
            )
        is_complete = remaining >= width
        counts = np.maximum(self.counts - width + 1, 0)
        if whole_if_short:
            is_complete[self.firsts[self.counts > 0]] = True
            counts = np.maximum(counts, self.counts > 0)
        return mix64(shingle_hashes[is_complete]), counts

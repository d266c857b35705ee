"""PartEnum signatures: sets that meet the similarity threshold always share at least one signature.

A Jaccard threshold bounds the Hamming distance of two sets in terms of their size, so sets are grouped into
size bands. Within a band, the hash domain is split into partitions, more than half as many as the maximum
distance, and each partition into cells. Similar sets then differ by at most one element in some partition, and
so agree on that partition with one cell left out. Every such subset of cells is a signature (Arasu et al.,
"Efficient Exact Set-Similarity Joins", 2006).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hashmark.llm.words import GOLDEN, Words, mix64

CELLS_PER_PART = 3
PARTS_PER_100_DIFFERENCES = 55
FULLNESS_BITS = 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct hashes of lowercase ``width``-word shingles. A shorter text is one shingle."""
    hashes, counts = Words.of(texts, lower=True).shingles(width, whole_if_short=True)
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [
        row[np.append(True, row[1:] != row[:-1])] if len(row) else row
        for row in sorted_hashes
    ]


def signatures(shingles: np.ndarray, threshold_percent: int) -> np.ndarray:
    """Return the signatures of a sorted, non-empty set for a minimum Jaccard similarity of ``threshold_percent``."""
    size = len(shingles)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    band_signatures = []
    # A pair is matched in the size band of its smaller set.
    for band_max in _band_upper_bounds(-(-size * threshold_percent // 100), size):
        n_parts = (
            _max_distance(band_max, threshold_percent)
            * PARTS_PER_100_DIFFERENCES
            // 100
            + 1
        )
        cells = np.arange(n_parts * CELLS_PER_PART, dtype=np.uint64)
        offsets = np.append(
            np.searchsorted(shingles, cells * np.uint64((1 << 64) // len(cells))), size
        )
        sums, counts = (
            _leave_one_out(totals[1:] - totals[:-1])
            for totals in (prefix_sums[offsets], offsets)
        )
        hashes = mix64(sums + (cells + np.uint64(band_max << 32)) * GOLDEN)
        # Sort larger subsets first, because nearly empty ones match by chance.
        sparsity = np.maximum((1 << FULLNESS_BITS) - 1 - counts, 0).view(np.uint64)
        ranked = np.sort((sparsity << (64 - FULLNESS_BITS)) | (hashes >> FULLNESS_BITS))
        # Prefix filter: a similar set shares at least min_overlap signatures, so the last min_overlap - 1 are redundant.
        min_overlap = 2 * n_parts - _max_distance(
            min(size, band_max), threshold_percent
        )
        band_signatures.append(ranked[: len(ranked) - min_overlap + 1])
    return np.concatenate(band_signatures).view(np.int64)


def _max_distance(smaller_size: int, threshold_percent: int) -> int:
    return smaller_size * (100 - threshold_percent) // threshold_percent


def _band_upper_bounds(min_size: int, max_size: int) -> Iterator[int]:
    """Yield the upper bound of each size band that overlaps ``min_size`` to ``max_size``. Bounds grow by about 1.5x."""
    lower, upper = 0, 1
    while lower < max_size:
        if upper >= min_size:
            yield upper
        lower = upper
        upper = max(upper + 1, upper * 3 // 2)


def _leave_one_out(cell_values: np.ndarray) -> np.ndarray:
    parts = cell_values.reshape(-1, CELLS_PER_PART)
    return (np.einsum("pc->p", parts)[:, None] - parts).ravel()

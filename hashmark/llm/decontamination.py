"""Detect benchmark contamination in a corpus using a prefix-filtered join of shingle sets.

A document can contain a benchmark item's window only if it contains all of the window's shingles. For full
containment, the prefix of a set sorted by ascending frequency is a single shingle, so each window's join key
is its rarest shingle in the corpus. A match determines the window's start position; if the window is within
the document's bounds, the match is verified word by word.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    to_list_array,
    apply_text_udf,
    to_struct_array,
    aggregate_text_counts,
    value_counts,
)
from hashmark.llm.frames import filter_by_flag, join_lookup, text_key
from hashmark.llm.words import NOT_ALPHANUMERIC, Words, expand_run_lengths
from hashmark.operators.joins import broadcast_if_small
from hashmark.session import stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# A 16 MB bitmap, fixed regardless of benchmark size, filters out most non-matching shingles before the joins.
BITMAP_BITS = 1 << 27

ShingleFilter = Callable[[Words], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add the columns ``n_words``, ``hit_words`` (sorted), ``item_ids`` (sorted) and ``contaminated``.

    Words are runs of ASCII letters, digits and characters of any other script, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item's ``text``, or the entire item if it is shorter.
    ``hit_words`` holds the zero-based positions of a document's words covered by any matching window, and
    ``item_ids`` holds the distinct ids of the items those windows belong to.

    Null and empty texts yield no words or windows. An item with a null ``item_id`` can match but is omitted
    from ``item_ids``. Rows with the same text get the same result regardless of their ids. An empty benchmark
    matches nothing, and an empty corpus returns an empty table.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_words": apply_text_udf(
                lambda texts: pa.array(_tokenize(texts).counts), "bigint", F.col("text")
            ),
            "hit_words": F.coalesce(match["hit_words"], F.array().cast("array<int>")),
            "item_ids": F.coalesce(
                match["item_ids"], F.array().cast(f"array<{id_type}>")
            ),
            "contaminated": match.isNotNull(),
        }

    matches = broadcast_if_small(_find_benchmark_matches(docs, benchmark, window_words))
    return join_lookup(docs, text_key(F.col("text")), matches, build_output_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input schema."""
    keys = broadcast_if_small(
        _find_benchmark_matches(docs, benchmark, window_words).select("key")
    )
    join_key = text_key(F.col("text"))
    return filter_by_flag(
        docs,
        lambda df, name: join_lookup(
            df, join_key, keys, lambda match: {name: match.isNull()}
        ),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``key``, ``hit_words`` and ``item_ids`` for each contaminated text."""
    windows = stored(_benchmark_windows(benchmark, window_words))
    shingle_width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    widths = sorted(
        row[0] for row in windows.select(shingle_width).distinct().collect()
    )
    prefixes = broadcast_if_small(_rarest_shingles(docs, windows, widths))

    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (
        (length <= F.col("n_words"))
        & (start >= 0)
        & (start + length <= F.col("n_words"))
    )
    candidate_words = F.slice("context", start - F.col("context_start") + 1, length)
    matches = stored(
        _find_candidate_shingles(
            docs, _build_shingle_filter(prefixes, widths), window_words
        )
        .join(prefixes, "shingle")
        .filter(F.when(in_bounds, candidate_words == F.col("words")))
        .select("key", "words", start.alias("start"))
        .distinct()
    )
    hits = matches.select(
        "key", F.explode(F.sequence("start", F.col("start") + length - 1)).alias("word")
    )
    matched_items = matches.join(windows.select("words", "item_id"), "words").select(
        "key", "item_id"
    )
    return (
        hits.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("word")).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``words`` and their ordered ``shingles``."""
    if window_words < SHINGLE_WORDS:
        raise ValueError(f"A window needs at least {SHINGLE_WORDS} words")

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        shingles, n_shingles = words.shingles(SHINGLE_WORDS, whole_if_short=True)
        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_idx, starts = expand_run_lengths(n_windows)

        def slice_windows(
            values: pa.Array, counts: np.ndarray, max_length: int
        ) -> pa.Array:
            lengths = np.minimum(counts, max_length)[item_idx]
            window_idx, offsets = expand_run_lengths(lengths)
            flat_starts = (np.cumsum(counts) - counts)[item_idx] + starts
            return to_list_array(
                lengths, values.take(flat_starts[window_idx] + offsets)
            )

        word_lists = slice_windows(words.strings(), words.counts, window_words)
        shingle_lists = slice_windows(
            pa.array(shingles.view(np.int64)),
            n_shingles,
            window_words - SHINGLE_WORDS + 1,
        )
        return to_list_array(
            n_windows, to_struct_array(words=word_lists, shingles=shingle_lists)
        )

    windows = apply_text_udf(
        extract_windows,
        "array<struct<words: array<string>, shingles: array<bigint>>>",
        F.col("text"),
    )
    return (
        benchmark.select("item_id", windows.alias("own"))
        .select("item_id", F.inline("own"))
        .distinct()
    )


def _rarest_shingles(
    docs: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the rarest ``shingle`` and its ``offset`` for each window whose shingles all occur in the corpus."""
    shingles = windows.select(
        "words", F.posexplode("shingles").alias("offset", "shingle")
    ).distinct()
    shingle_filter = _build_shingle_filter(shingles, widths)

    def count_shingles(texts: pa.Array) -> pa.Table:
        return value_counts(
            np.concatenate(
                [hashes for hashes, _, _ in shingle_filter(_tokenize(texts))]
            ),
            "shingle",
        )

    frequencies = stored(
        aggregate_text_counts(docs, count_shingles, {"shingle": "bigint"})
    )
    rarest = F.min(
        F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
    ).alias("rarest")
    prefixes = (
        shingles.join(frequencies, "shingle", "left").groupBy("words").agg(rarest)
    )
    return prefixes.filter("rarest.n > 0").select(
        "words", "rarest.shingle", "rarest.offset"
    )


def _find_candidate_shingles(
    docs: DataFrame, shingle_filter: ShingleFilter, window_words: int
) -> DataFrame:
    """Return each shingle that passes the filter, with its text's ``key`` and the context a window could span."""

    def extract_candidates(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        shingles, doc_idx, positions = map(
            np.concatenate, zip(*shingle_filter(words), strict=True)
        )
        order = np.argsort(doc_idx, kind="stable")
        shingles = shingles[order]
        doc_idx = doc_idx[order]
        positions = positions[order]
        starts = np.maximum(positions - (window_words - SHINGLE_WORDS), 0)
        lengths = np.minimum(positions + window_words, words.counts[doc_idx]) - starts
        context_idx, offsets = expand_run_lengths(lengths)
        candidates = to_struct_array(
            shingle=shingles,
            position=positions.astype(np.int32),
            n_words=words.counts[doc_idx],
            context_start=starts.astype(np.int32),
            context=to_list_array(
                lengths,
                words.strings((words.firsts[doc_idx] + starts)[context_idx] + offsets),
            ),
        )
        return to_list_array(np.bincount(doc_idx, minlength=len(texts)), candidates)

    fields = "shingle: bigint, position: int, n_words: bigint, context_start: int, context: array<string>"
    candidates = apply_text_udf(
        extract_candidates, f"array<struct<{fields}>>", F.col("text")
    )
    return docs.select(
        text_key(F.col("text")).alias("key"), candidates.alias("own")
    ).select("key", F.inline("own"))


def _build_shingle_filter(shingles: DataFrame, widths: Sequence[int]) -> ShingleFilter:
    """Build a bitmap filter that accepts every ``shingle`` in ``shingles``, with few false positives.

    For each width, the filter yields the hashes, document indices and positions of a batch's accepted shingles.
    """
    cells = (
        shingles.select(F.pmod("shingle", F.lit(BITMAP_BITS)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitmap = shingles.sparkSession.sparkContext.broadcast(bitmap)

    def filter_shingles(
        words: Words,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for width in widths or [SHINGLE_WORDS]:
            hashes, counts = words.shingles(width)
            bit_idx = hashes.view(np.int64) & (BITMAP_BITS - 1)
            match_idx = np.flatnonzero(
                (broadcast_bitmap.value[bit_idx >> 6] >> (bit_idx & 63)) & 1
            )
            end_offsets = np.cumsum(counts)
            doc_idx = np.searchsorted(end_offsets, match_idx, "right")
            yield hashes[match_idx].view(np.int64), doc_idx, match_idx - (
                end_offsets - counts
            )[doc_idx]

    return filter_shingles


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_ALPHANUMERIC, lower=True)

"""Group the spelling variants in a corpus under their canonical forms.

One edit removes at most one letter from a word and adds at most one, so words at edit distance one have
letter-count vectors within L1 distance two. The search finds every such pair:

1. Anagrams share a letter-count vector, so only the distinct vectors are searched.
2. Each word length has a k-d tree. Its top levels are built from a sample and partition the vectors into cells of
   bounded size; a task builds a cell's lower levels. Each vector is queried at its length and the next shorter one.
3. A match identifies the dropped and added letters, but not their position. The edit is applied at each possible
   position of every word with those letters, and a join keeps the results that are in the vocabulary. This avoids
   a cross join between the words of two vectors, however many anagrams there are.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import to_list_array, apply_text_udf, slice_batch
from hashmark.llm.frames import deterministic_uniform
from hashmark.llm.kd_tree import KdTree
from hashmark.llm.words import GOLDEN, expand_run_lengths
from hashmark.operators.joins import broadcast_if_small
from hashmark.session import stored

LETTER = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 6
MIN_OCCURRENCES = 5
MIN_RATIO = 5
# Size limits in matrix elements (number of vectors times alphabet size).
CELL_COUNTS = 1 << 19
SAMPLE_COUNTS = 1 << 23
SEARCH_COUNTS = 1 << 15
SAMPLED_PER_CELL = 256
NO_LETTER = -1
INVERSE_OF_GOLDEN = np.uint64(pow(int(GOLDEN), -1, 1 << 64))


def word_occurrences(
    docs: DataFrame, keep: Sequence[str] = (), min_letters: int = MIN_LETTERS
) -> DataFrame:
    """Extract each run of ``min_letters`` or more Latin-1 letters in non-null ``text`` as a ``word``, lowercasing A-Z."""
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0)
    )
    word = F.col("word")
    # Most words have no uppercase letter, and checking for one is much cheaper than calling translate.
    lowercased = F.when(
        word.rlike("[A-Z]"),
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase),
    )
    occurrences = docs.select(*keep, F.explode(matches).alias("word"))
    return occurrences.withColumn("word", F.coalesce(lowercased, word))


def count_words(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return each distinct ``word`` that meets the length and frequency thresholds, with its count ``n``."""
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown. Spark would evaluate a separate length filter on every occurrence.
    return counts.filter(
        F.when(F.col("n") >= min_occurrences, F.length("word")) - min_letters >= 0
    )


def group_variants(vocabulary: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Return each ``word`` with its count ``n``, ``form``, form count ``form_n``, ``root`` and neighbor count ``n_near``.

    Words are neighbors if they differ by one inserted, deleted or replaced code point. The form is the most frequent
    neighbor, with ties broken by code-point order, if it is at least ``min_ratio`` times as frequent; otherwise null.
    The root is the last word in the chain of forms, or the word itself if it has no form.

    Rows with a null or empty word, or without a positive count, are skipped. Counts of duplicate words are summed.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if min_ratio <= 1:
        raise ValueError("A form must be more frequent than its variants")
    word_counts = (
        vocabulary.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = stored(word_counts)
    symmetric_pairs = find_one_edit_pairs(words).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    best = F.min(F.struct((-F.col("other_n")).alias("rarity"), "other"))
    neighbor_stats = symmetric_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best")
    )
    best_count = -F.col("best.rarity")
    is_variant = best_count >= min_ratio * F.col("n")
    word_forms = stored(
        words.join(neighbor_stats, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, best_count).alias("form_n"),
        )
    )
    roots = _resolve_roots(
        word_forms.select("word", F.col("form").alias("root")).dropna()
    )
    return word_forms.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` must hold distinct, non-empty words with their counts. A word's number of neighbors is at most
    about twice its length times the alphabet size.
    """
    letters = F.array_join(F.sort_array(F.split("word", "")), "").alias("letters")
    word_hash = apply_text_udf(
        lambda batch: pa.array(_WordHashes(batch).hashes.view(np.int64)),
        "bigint",
        F.col("word"),
    )
    words = stored(words.select("word", "n", letters, word_hash.alias("hash")))
    edits = _letter_edits(stored(words.select("letters").distinct()))
    word_edits = words.select("letters", "word").join(edits, "letters").drop("letters")
    candidates = word_edits.mapInArrow(
        _apply_edits, "hash bigint, place int, other_hash bigint"
    )

    others = words.selectExpr("hash AS other_hash", "word AS other", "n AS other_n")
    matches = candidates.join(
        broadcast_if_small(others.select("other_hash")), "other_hash", "left_semi"
    )
    pairs = (
        matches.join(others, "other_hash").join(words, "hash").filter("word != other")
    )
    rest, other_rest = (
        F.overlay(name, F.lit(""), F.col("place") + 1, F.lit(1))
        for name in ("word", "other")
    )
    is_one_edit = (rest == F.col("other")) | (
        (rest == other_rest) & (F.length("word") == F.length("other"))
    )
    return pairs.filter(is_one_edit).select("word", "n", "other", "other_n").distinct()


def _letter_edits(anagrams: DataFrame) -> DataFrame:
    """Find the ``dropped`` and ``added`` code points that turn each anagram key (sorted ``letters``) into another.

    For two vectors of the same word length, only the direction that drops the lower code point is returned.
    """
    distinct_letters = anagrams.select(
        F.explode(F.array_distinct(F.split("letters", "")))
    ).distinct()
    alphabet = np.array(
        sorted(ord(letter) for (letter,) in distinct_letters.collect()) or [0]
    )
    trees = _build_partition_trees(anagrams, alphabet)
    single_cell_tree = KdTree.build(np.zeros((1, 1), np.int32))

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, letters, counts in _batch_by_length(batch["letters"], alphabet):
                # Index the vector in its own cell, then query the cells in range at its length and the next shorter one.
                for target_length, surplus, shortfall in (
                    (length, 0, 0),
                    (length, 1, 1),
                    (length - 1, 1, 0),
                ):
                    rows, cells = trees.get(target_length, single_cell_tree).search(
                        counts, surplus, shortfall
                    )
                    lengths = np.full(len(rows), target_length)
                    is_indexed = np.full(len(rows), surplus == 0)
                    yield pa.record_batch(
                        {
                            "length": lengths,
                            "cell": cells,
                            "is_home": is_indexed,
                            "letters": letters.take(rows),
                        }
                    )

    def find_edits(cell: pa.Table) -> pa.Table:
        letters = cell["letters"].combine_chunks()
        is_indexed = cell["is_home"].to_numpy()
        return _search_cell(
            letters.filter(is_indexed), letters.filter(~is_indexed), alphabet
        )

    routed = anagrams.mapInArrow(
        route_to_cells, "length bigint, cell bigint, is_home boolean, letters string"
    )
    return routed.groupBy("length", "cell").applyInArrow(
        find_edits, "letters string, dropped array<int>, added array<int>"
    )


def _build_partition_trees(
    anagrams: DataFrame, alphabet: np.ndarray
) -> dict[int, KdTree]:
    """Build a k-d tree per word length whose leaves are the cells. The bounded sample affects only load balance."""
    cell_size = max(1, CELL_COUNTS // len(alphabet))
    fraction = min(
        1,
        SAMPLED_PER_CELL / cell_size,
        SAMPLE_COUNTS / len(alphabet) / max(anagrams.count(), 1),
    )

    def count_letters(letters: pa.Array) -> pa.Array:
        return to_list_array(
            np.full(len(letters), len(alphabet)),
            _letter_counts(letters, alphabet).ravel(),
        )

    sample = anagrams.filter(deterministic_uniform(0, F.col("letters")) < fraction)
    vectors = sample.select(
        apply_text_udf(count_letters, "array<int>", F.col("letters"))
    ).toArrow()[0]
    counts = pc.list_flatten(vectors).to_numpy().reshape(-1, len(alphabet))
    lengths = counts.sum(axis=1)
    return {
        length: KdTree.build(counts[lengths == length], fraction * cell_size)
        for length in set(lengths.tolist())
    }


def _search_cell(
    indexed_keys: pa.Array, query_keys: pa.Array, alphabet: np.ndarray
) -> pa.Table:
    schema = pa.schema(
        {
            "letters": pa.string(),
            "dropped": pa.list_(pa.int32()),
            "added": pa.list_(pa.int32()),
        }
    )
    results = [schema.empty_table()]
    if not len(indexed_keys):
        return results[0]
    points = _letter_counts(indexed_keys, alphabet)
    tree = KdTree.build(points)
    point_by_leaf = np.zeros(len(tree.axes), np.intp)
    point_by_leaf[tree.leaves_of(points)] = np.arange(len(points))
    for length, letters, counts in _batch_by_length(query_keys, alphabet):
        shortfall = int(length == points[0].sum())
        rows, leaves = tree.search(counts, 1, shortfall)
        diffs = counts[rows] - points[point_by_leaf[leaves]]
        is_neighbor = np.abs(diffs).sum(axis=1) == 1 + shortfall
        dropped, added = alphabet[diffs.argmax(axis=1)], np.where(
            shortfall, alphabet[diffs.argmin(axis=1)], NO_LETTER
        )
        matches = np.flatnonzero(
            is_neighbor & ((added == NO_LETTER) | (dropped < added))
        )
        matches = matches[np.argsort(rows[matches], kind="stable")]
        matched_rows, n_edits = np.unique(rows[matches], return_counts=True)
        edit_lists = [
            to_list_array(n_edits, code_points[matches].astype(np.int32))
            for code_points in (dropped, added)
        ]
        results.append(
            pa.table([letters.take(matched_rows), *edit_lists], schema=schema)
        )
    return pa.concat_tables(results)


def _batch_by_length(
    letters: pa.Array, alphabet: np.ndarray
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Yield batches of equal-length strings with their letter counts, sized for a single search."""
    lengths = pc.utf8_length(letters).to_numpy()
    batch_size = max(1, SEARCH_COUNTS // len(alphabet))
    for length in np.unique(lengths).tolist():
        group = letters.filter(lengths == length)
        for start in range(0, len(group), batch_size):
            yield length, group[start : start + batch_size], _letter_counts(
                group[start : start + batch_size], alphabet
            )


def _letter_counts(words: pa.Array, alphabet: np.ndarray) -> np.ndarray:
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    bins = word_ids * len(alphabet) + np.searchsorted(alphabet, _code_points(words))
    return (
        np.bincount(bins, minlength=len(words) * len(alphabet))
        .astype(np.int32)
        .reshape(len(words), -1)
    )


def _code_points(words: pa.Array) -> np.ndarray:
    return np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    ).astype(np.int64)


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in slice_batch(batch["word"]):
            rows, batch = batch[: len(words)], batch[len(words) :]
            word_ids = np.repeat(
                np.arange(len(words)), rows["dropped"].value_lengths().to_numpy()
            )
            dropped, added = (
                rows[name].flatten().to_numpy().astype(np.int64)
                for name in ("dropped", "added")
            )
            yield _WordHashes(words).edited(word_ids, dropped, added)


class _WordHashes:
    """Polynomial word hashes that can be updated for an edit without building the edited string."""

    def __init__(self, words: pa.Array):
        lengths = pc.utf8_length(words).to_numpy()
        self.letters = _code_points(words)
        self.owners, self.places = expand_run_lengths(lengths)
        self.weights = np.cumprod(np.full(lengths.max(), GOLDEN))[self.places]
        self.terms = (self.letters + 1).view(np.uint64) * self.weights
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.terms))
        ends = np.cumsum(lengths)
        self.prefixes = prefix_sums[:-1] - prefix_sums[ends - lengths][self.owners]
        self.hashes = prefix_sums[ends] - prefix_sums[ends - lengths]

    def edited(
        self, word_ids: np.ndarray, dropped: np.ndarray, added: np.ndarray
    ) -> pa.RecordBatch:
        """Return a word's hash before and after each of its edits, for every position of the dropped letter."""
        keys = self.owners << 21 | self.letters
        query_keys = word_ids << 21 | dropped
        order = np.argsort(keys)
        starts, ends = (
            np.searchsorted(keys[order], query_keys, side) for side in ("left", "right")
        )
        edits, offsets = expand_run_lengths(ends - starts)
        idx = order[starts[edits] + offsets]
        old_hashes = self.hashes[word_ids[edits]]
        replaced = (
            old_hashes + (added - dropped).view(np.uint64)[edits] * self.weights[idx]
        )
        deleted = (
            self.prefixes[idx]
            + (old_hashes - self.prefixes[idx] - self.terms[idx]) * INVERSE_OF_GOLDEN
        )
        new_hashes = np.where(added[edits] == NO_LETTER, deleted, replaced)
        # Deleting any letter in a run of equal letters gives the same word, so keep only the first deletion.
        is_duplicate = (
            (added[edits] == NO_LETTER)
            & (self.places[idx] > 0)
            & (self.letters[idx] == self.letters[idx - 1])
        )
        columns = [
            old_hashes.view(np.int64),
            self.places[idx].astype(np.int32),
            new_hashes.view(np.int64),
        ]
        return pa.record_batch(columns, ["hash", "place", "other_hash"]).filter(
            ~is_duplicate
        )


def _resolve_roots(roots: DataFrame) -> DataFrame:
    """Resolve each ``root`` by pointer jumping. Word counts increase along a chain, so there are no cycles."""
    while True:
        parents = roots.selectExpr("word AS root", "root AS further")
        joined = stored(roots.join(parents, "root", "left"))
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots

"""Reject texts that are short, repetitive, or statistical outliers for every language in the corpus.

A language profile has two histograms: character classes, and the most frequent words plus one bin for all
others. The first uses median proportions across the language's texts, so low-quality texts do not skew
it. A text is compared with both by Jensen-Shannon distance, which ranges from 0 to 1.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import to_ddl
from hashmark.llm.batches import (
    apply_text_udf,
    to_struct_array,
    aggregate_text_counts,
    value_counts,
)
from hashmark.llm.frames import derive_columns_by_shard
from hashmark.llm.words import (
    GOLDEN,
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    join_text_bytes,
    expand_run_lengths,
)
from hashmark.operators.ranking import get_top_k_per_group
from hashmark.session import stored

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:?'\"()-"
# A non-ASCII character is counted once, by its UTF-8 leading byte.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITE_SPACE,
    "pause": PUNCTUATION,
    "symbol": SYMBOLS,
    "other": NOT_ALPHANUMERIC.translate(None, WHITE_SPACE + PUNCTUATION + SYMBOLS),
    "wide": bytes(range(0xC0, 0x100)),
}
CLASS_OF_BYTE = np.array(
    [
        [byte in members for members in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
REPEAT_WIDTH = 3
SHARE_STEPS = 1000
MAX_SHARD_BYTES = 16 << 20
LANGUAGE_BATCH_SIZE = 64
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DISTANCE_COLUMNS = {
    "nearest_lang": "string",
    "class_distance": "double",
    "word_distance": "double",
}


@dataclass(frozen=True)
class LanguageProfiles:
    """One row per language ``group``: median ``classes``, the top ``n_common`` ``words`` and the ``total`` word count.

    Tasks load one of ``n_shelves`` shards at a time, so memory does not limit the number of languages.
    """

    table: DataFrame
    n_common: int
    n_shelves: int

    def on_shelf(self, shard: int) -> dict[str, dict]:
        """Collect a shard's profiles: "common" words and the "classes" and "words" proportions, other words last."""
        rows = self.table.filter(
            F.pmod(F.xxhash64("group"), F.lit(self.n_shelves)) == shard
        ).collect()
        return {
            row.group: {
                "classes": _normalize_counts(
                    np.array([row.classes[name] for name in CHARACTER_CLASSES])
                ),
                "common": [word.term for word in row.words],
                "words": _normalize_counts(
                    np.diff([0, *np.cumsum([word.n for word in row.words]), row.total])
                ),
            }
            for row in sorted(rows, key=lambda row: row.group)
        }


def fit_language_profiles(docs: DataFrame, n_common: int = 24) -> LanguageProfiles:
    """Fit character and word histograms per ``lang``, skipping rows with a null ``lang`` or ``text``."""

    def count_features(texts: pa.Array) -> pa.Table:
        terms = _tokenize_terms(texts)
        bins = np.rint(
            SHARE_STEPS * _normalize_counts(_class_counts(texts)[terms.counts > 0])
        ).astype(np.int64)
        features = {
            name: pa.array(col).cast(pa.string())
            for name, col in zip(CHARACTER_CLASSES, bins.T, strict=True)
        }
        histograms = {
            kind: value_counts(col, "term")
            for kind, col in (features | {"word": terms.strings()}).items()
        }
        return pa.concat_tables(
            histogram.append_column("kind", pa.repeat(kind, len(histogram)))
            for kind, histogram in histograms.items()
        )

    key_types = {"kind": "string", "term": "string"}
    counts = stored(
        aggregate_text_counts(
            docs, count_features, key_types, F.col("lang"), F.make_valid_utf8("text")
        )
    )
    word_counts = counts.filter("kind = 'word'")
    totals = word_counts.groupBy("group").agg(F.sum("n").alias("total"))
    top_words = get_top_k_per_group(
        word_counts, ["group"], [F.desc("n"), "term"], n_common
    )
    word_lists = top_words.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("term", "n"))).alias("words")
    )
    median = F.percentile(F.col("term").cast("int"), 0.5, F.col("n")).alias("median")
    medians = counts.filter("kind != 'word'").groupBy("group", "kind").agg(median)
    median_map = F.map_from_entries(F.collect_list(F.struct("kind", "median"))).alias(
        "classes"
    )
    table = stored(
        totals.join(word_lists, "group").join(
            medians.groupBy("group").agg(median_map), "group"
        )
    )
    max_words, n_bytes = table.agg(
        F.max(F.size("words")), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return LanguageProfiles(
        table, max_words or 0, (n_bytes or 0) // MAX_SHARD_BYTES + 1
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_class_distance: float = 0.2,
    max_word_distance: float = 0.35,
) -> DataFrame:
    """Add counts and distances computed over each full ``text``, and the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` flags texts with fewer than
    ``min_words`` words, whose histograms are unreliable, or with too many repeated words. Any other text is
    kept if its ``class_distance`` and ``word_distance`` from its ``nearest_lang`` are within the thresholds,
    which are widened by the expected sampling noise for its length.

    Null and blank texts have zero counts and null distances, and fail. Without profiles, only the base rules
    apply. Ties between languages are broken by name. Each row is evaluated independently on its text,
    including duplicates. Empty input returns an empty DataFrame.
    """

    def metrics_for_shard(shard: int) -> Column:
        profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles.on_shelf(shard))

        def compute_metrics(texts: pa.Array) -> pa.Array:
            counts = _class_counts(texts)
            return to_struct_array(
                **_quality_counts(texts, counts),
                **_find_nearest_language(texts, counts, profiles_bc.value)
            )

        return apply_text_udf(
            compute_metrics,
            to_ddl(dict.fromkeys(COUNT_COLUMNS, "bigint") | DISTANCE_COLUMNS),
            F.col("text"),
        )

    def select_nearest(*results: Column) -> Column:
        distances = (
            result["class_distance"] + result["word_distance"] for result in results
        )
        ranked = (
            F.struct(
                dist.isNull().alias("none"),
                dist.alias("far"),
                result["nearest_lang"].alias("name"),
                result.alias("own"),
            )
            for dist, result in zip(distances, results, strict=True)
        )
        return F.least(*ranked)["own"]

    def apply_rules(metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        base_failed = (n_words < min_words) | (
            100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
        )
        is_outlier = (
            metrics["class_distance"]
            > _adjust_for_sample_size(
                max_class_distance, len(CHARACTER_CLASSES), metrics["word_chars"]
            )
        ) | (
            metrics["word_distance"]
            > _adjust_for_sample_size(max_word_distance, profiles.n_common + 1, n_words)
        )
        return {
            **{name: metrics[name] for name in (*COUNT_COLUMNS, *DISTANCE_COLUMNS)},
            "base_failed": base_failed,
            "kept": ~base_failed & ~F.coalesce(is_outlier, F.lit(False)),
        }

    return derive_columns_by_shard(
        docs, range(profiles.n_shelves), metrics_for_shard, select_nearest, apply_rules
    )


def jensen_shannon_distance(
    proportions: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row of ``proportions`` from ``reference``."""
    entropy = lambda p: -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)
    divergence = (
        entropy((proportions + reference) / 2)
        - (entropy(proportions) + entropy(reference)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def _adjust_for_sample_size(
    threshold: float, n_bins: int, sample_size: Column
) -> Column:
    """Widen ``threshold`` for sampling noise, a divergence of about ``(n_bins - 1) / (8 ln 2 sample_size)`` bits."""
    return F.sqrt(
        threshold**2
        + (n_bins - 1) / (8 * float(np.log(2))) / F.greatest(sample_size, F.lit(1))
    )


def _class_counts(texts: pa.Array) -> np.ndarray:
    raw, offsets = join_text_bytes(texts)
    data = np.frombuffer(raw, np.uint8)
    spans = zip(offsets[:-1], offsets[1:] - 1, strict=True)
    byte_counts = np.array(
        [np.bincount(data[start:stop], minlength=256) for start, stop in spans]
    )
    return (byte_counts @ CLASS_OF_BYTE).astype(np.int64)


def _quality_counts(texts: pa.Array, class_counts: np.ndarray) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    lines = Words.of(texts, b"\n")
    counts_by_class = dict(zip(CHARACTER_CLASSES, class_counts.T, strict=True))
    count_by_text = lambda text_ids: np.bincount(text_ids, minlength=len(texts))

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_text_ids = lines.owners()[has_word]
    _, unique_lines = np.unique(
        _scope_hashes_to_text(lines.hashes[has_word], line_text_ids), return_index=True
    )

    shingles, n_shingles = words.shingles(REPEAT_WIDTH)
    shingle_text_ids, positions = expand_run_lengths(n_shingles)
    shingles = _scope_hashes_to_text(shingles, shingle_text_ids)
    ordered = np.sort(shingles)
    is_repeated = pc.is_in(
        shingles, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    ).to_numpy(False)
    repeat_starts = (words.firsts[shingle_text_ids] + positions)[is_repeated]
    is_in_repeat = np.zeros(len(words.starts), bool)
    is_in_repeat[repeat_starts[:, None] + np.arange(REPEAT_WIDTH)] = True
    return {
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1) - counts_by_class["space"],
        "n_symbols": counts_by_class["symbol"],
        "n_dup_lines": count_by_text(line_text_ids)
        - count_by_text(line_text_ids[unique_lines]),
        "n_repeat_words": count_by_text(words.owners()[is_in_repeat]),
    }


def _find_nearest_language(
    texts: pa.Array, class_counts: np.ndarray, profiles: Mapping[str, dict]
) -> dict[str, pa.Array]:
    nearest = np.zeros(len(texts), np.intp)
    best_distances = np.full((2, len(texts)), np.inf)
    for index, distances in enumerate(_distances(texts, class_counts, profiles)):
        is_nearer = distances.sum(axis=0) < best_distances.sum(axis=0)
        nearest[is_nearer], best_distances[:, is_nearer] = (
            index,
            distances[:, is_nearer],
        )
    is_blank = (
        class_counts.sum(axis=1)
        == class_counts[:, list(CHARACTER_CLASSES).index("space")]
    )
    is_unknown = is_blank | (not profiles)
    return {
        "nearest_lang": pa.array(list(profiles), pa.string()).take(
            pa.array(nearest, mask=is_unknown)
        ),
        "class_distance": pa.array(best_distances[0], mask=is_unknown),
        "word_distance": pa.array(best_distances[1], mask=is_unknown),
    }


def _distances(
    texts: pa.Array, class_counts: np.ndarray, profiles: Mapping[str, dict]
) -> Iterator[np.ndarray]:
    """Yield the texts' character class distances and word distances for each language profile."""
    terms = _tokenize_terms(texts)
    strings = terms.strings()
    text_ids = terms.owners()
    class_proportions = _normalize_counts(class_counts)
    for batch in batched(profiles.values(), LANGUAGE_BATCH_SIZE):
        vocabulary = pa.array(
            sorted({word for profile in batch for word in profile["common"]})
        )
        n_bins = len(vocabulary) + 1
        term_ids = pc.index_in(strings, vocabulary).fill_null(n_bins - 1).to_numpy()
        term_counts = np.bincount(
            text_ids * n_bins + term_ids, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)
        for profile in batch:
            top_counts = term_counts[
                :, pc.index_in(profile["common"], vocabulary).to_numpy()
            ]
            word_proportions = _normalize_counts(
                np.column_stack([top_counts, terms.counts - top_counts.sum(axis=1)])
            )
            class_distances = jensen_shannon_distance(
                class_proportions, profile["classes"]
            )
            yield np.array(
                [
                    class_distances,
                    jensen_shannon_distance(word_proportions, profile["words"]),
                ]
            )


def _tokenize_terms(texts: pa.Array) -> Words:
    """Tokenize texts for the word histograms, dropping ASCII punctuation and lowercasing ASCII letters."""
    return Words.of(texts, NOT_ALPHANUMERIC, lower=True)


def _scope_hashes_to_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with the text index so that equal values match only within the same text."""
    return hashes + text_ids.view(np.uint64) * GOLDEN


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)

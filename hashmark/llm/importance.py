"""Select documents that resemble a target sample by importance resampling.

The target and the raw corpus each get a bag-of-n-grams model over hashed unigrams and bigrams. A
document's weight is its likelihood ratio under the two, and adding Gumbel noise to the log weights makes the
top ``k`` a sample without replacement (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import apply_text_udf, aggregate_text_counts
from hashmark.llm.frames import derive_columns, deterministic_uniform
from hashmark.llm.words import Words
from hashmark.operators.running import with_row_number
from hashmark.session import stored

N_BUCKETS = 1 << 14
NGRAM_SIZES = (1, 2)
# Mixture weight of the raw model in the target model. Bounds the penalty for features missing from the sample.
RAW_SHARE = 0.05


def sample_target_documents(
    docs: DataFrame, target_ids: DataFrame, max_documents: int = 100_000
) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``target_ids``, limited to the ``max_documents`` lowest-hash ids."""
    ids = (
        target_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    return docs.join(F.broadcast(ids.limit(max_documents)), "doc_id", "left_semi")


def fit_log_ratios(raw: DataFrame, target: DataFrame) -> np.ndarray:
    """Return the log ratio of ``target`` to ``raw`` probability for each hash bucket.

    Both models count every word of every row. If either input has no words, all log ratios are zero.
    """
    raw_counts = _bucket_counts(raw)
    target_counts = _bucket_counts(target)
    if not (raw_counts.any() and target_counts.any()):
        return np.zeros(N_BUCKETS)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + N_BUCKETS)
    return np.log(
        (1 - RAW_SHARE) * target_counts / target_counts.sum() / raw_model + RAW_SHARE
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Add ``log_weight``, a noisy ``sampling_key``, and a ``kept`` flag for the top ``fraction`` of keys.

    The fraction applies to rows with at least one word and is rounded to whole rows. Null and blank texts
    have a null weight and are never kept. The noise is a hash of ``seed``, ``doc_id`` and the text, so results
    are deterministic, null ids are supported, and duplicate rows tie. All rows tied at the cutoff are kept.
    Empty input gives empty output.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must lie between 0 and 1")

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        weights = np.zeros(len(texts))
        for buckets, counts in _hashed_ngram_features(words):
            weights += np.bincount(
                np.repeat(np.arange(len(texts)), counts),
                log_ratios[buckets],
                len(texts),
            )
        return pa.array(weights, mask=words.counts == 0)

    gumbel = -F.log(-F.log(deterministic_uniform(seed, F.col("doc_id"), F.col("text"))))
    weighted_docs = derive_columns(
        docs,
        apply_text_udf(compute_log_weights, "double", F.col("text")),
        lambda weight: {"log_weight": weight, "sampling_key": weight + gumbel},
    )
    return weighted_docs.withColumn(
        "kept", F.coalesce(_is_in_top_fraction(weighted_docs, fraction), F.lit(False))
    )


def _is_in_top_fraction(weighted_docs: DataFrame, fraction: float) -> Column:
    # A sort samples its input, so materialize the keys to avoid recomputing them. The texts are not sorted.
    keys = stored(weighted_docs.select("sampling_key").dropna())
    k = round(fraction * keys.count())
    cutoff = (
        with_row_number(keys, [F.desc("sampling_key")], name="place")
        .filter(F.col("place") == k)
        .first()
    )
    return F.col("sampling_key") >= cutoff.sampling_key if cutoff else F.lit(False)


def _hashed_ngram_features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For unigrams and bigrams, return the hash buckets in text order and the n-gram count per text."""
    ngrams = [words.shingles(width) for width in NGRAM_SIZES]
    return [
        (hashes.view(np.int64) & (N_BUCKETS - 1), counts) for hashes, counts in ngrams
    ]


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    def count_features(texts: pa.Array) -> pa.Table:
        counts = sum(
            np.bincount(buckets, minlength=N_BUCKETS)
            for buckets, _ in _hashed_ngram_features(Words.of(texts))
        )
        return pa.table({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = aggregate_text_counts(docs, count_features, {"bucket": "bigint"}).toArrow()
    counts = np.zeros(N_BUCKETS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts

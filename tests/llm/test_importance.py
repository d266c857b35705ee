import numpy as np
import pyarrow as pa
import pytest

from hashmark.llm import jobs
from hashmark.llm.importance import (
    N_BUCKETS,
    fit_log_ratios,
    sample_target_documents,
    resample,
)
from hashmark.llm.words import Words
from tests.llm.samples import collect_by_id, make_documents, generate_text, split_words
from tests.support import make_df, records


def test_keeps_unlabelled_documents_similar_to_target(spark):
    make_spam = lambda i: " ".join(
        word + "$$$" for word in generate_text(i, 150).split()
    )
    docs_df = make_documents(
        spark, [generate_text(i, 150) if i % 4 else make_spam(i) for i in range(200)]
    )
    target_ids_df = make_df(
        spark, [(i,) for i in range(100) if i % 4] + [(None,), (1,)], doc_id="bigint"
    )
    actual = collect_by_id(
        resample(
            docs_df,
            fit_log_ratios(docs_df, sample_target_documents(docs_df, target_ids_df)),
            0.75,
        ),
        "kept",
    )
    assert actual == {i: bool(i % 4) for i in range(200)}
    assert (
        sample_target_documents(docs_df, target_ids_df, max_documents=10).count() == 10
    )


def test_log_weight_sums_unigram_and_bigram_log_ratios(spark):
    docs_df = make_documents(spark, ["a b c", "a", "", None])
    weights = collect_by_id(
        resample(docs_df, np.full(N_BUCKETS, 0.5), 1), "log_weight", "kept"
    )
    assert weights == {
        0: (2.5, True),
        1: (0.5, True),
        2: (None, False),
        3: (None, False),
    }


def test_sampling_follows_weights_and_is_deterministic(spark):
    # Log weights are 1 for one word and 3 for two words (two unigrams and a bigram), giving odds of e squared.
    docs_df = make_documents(spark, ["a", "a b"] * 10_000)
    sample_ids = lambda df, seed: set(
        collect_by_id(
            resample(df, np.ones(N_BUCKETS), 0.05, seed).filter("kept"), "kept"
        )
    )
    selected_ids = sample_ids(docs_df, 0)
    assert len(selected_ids) == 1000
    assert sum(i % 2 for i in selected_ids) / 1000 == pytest.approx(
        1 / (1 + np.exp(-2)), abs=0.04
    )
    assert (
        sample_ids(docs_df.repartition(5), 0) == selected_ids != sample_ids(docs_df, 1)
    )


def test_keeps_all_tied_rows_and_empty_target_gives_uniform_weights(spark):
    docs_df = make_documents(spark, ["same"] * 4, ids=[7] * 4)
    log_ratios = fit_log_ratios(docs_df, docs_df.limit(0))
    assert not log_ratios.any()
    assert resample(docs_df, log_ratios, 0.25).filter("kept").count() == 4
    assert resample(docs_df, log_ratios, 0).filter("kept").count() == 0


def test_job_log_weights_and_top_k_match_brute_force(spark, small_dir):
    def hash_ngrams(text):
        words = split_words(text)
        ngrams = pa.array([*words, *map(" ".join, zip(words, words[1:], strict=False))])
        return (
            Words.of(ngrams).shingles(2, whole_if_short=True)[0] % N_BUCKETS
        ).astype(int)

    doc_buckets = {
        doc.doc_id: hash_ngrams(doc.text)
        for doc in records(small_dir, "documents")
        if split_words(doc.text)
    }
    labels = {label.doc_id: label.quality for label in records(small_dir, "labels")}
    count_buckets = lambda ids: np.bincount(
        np.concatenate([doc_buckets[i] for i in ids]), minlength=N_BUCKETS
    )
    raw_counts = count_buckets(doc_buckets) + 1
    target_counts = count_buckets(i for i in doc_buckets if labels.get(i) == 1)
    log_ratios = np.log(
        0.95 * (target_counts / target_counts.sum()) / (raw_counts / raw_counts.sum())
        + 0.05
    )
    rows = (
        jobs.resampled_documents(spark, small_dir)
        .dropna()
        .orderBy("sampling_key")
        .collect()
    )
    assert {row.doc_id: row.log_weight for row in rows} == pytest.approx(
        {i: log_ratios[b].sum() for i, b in doc_buckets.items()}
    )
    k = round(np.mean(list(labels.values())) * len(doc_buckets))
    assert [row.kept for row in rows] == [False] * (len(doc_buckets) - k) + [True] * k

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hashmark.llm.language import (
    code_lengths,
    fit_language_models,
    identify_languages,
    keep_identified,
)
from tests.llm.samples import SYLLABLES, collect_by_id, make_documents, generate_text

TRAINING_SAMPLES = [
    (generate_text(i, 150, language), language)
    for language in SYLLABLES
    for i in range(8)
]


@pytest.fixture(scope="module")
def training(spark):
    return make_documents(
        spark,
        [text for text, _ in TRAINING_SAMPLES],
        lang=[language for _, language in TRAINING_SAMPLES],
    )


@pytest.fixture(scope="module")
def models(training):
    return fit_language_models(training)


def coded_bytes(text):
    return bytes(3) + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode() + b" ")


def reference_bits_per_byte(training, text):
    """Compute bits per byte using PPM method C with exclusion, one byte and one escape at a time."""
    context_counts = defaultdict(Counter)
    for data in map(coded_bytes, training):
        for i in range(3, len(data)):
            for order in range(4):
                context_counts[data[i - order : i]][data[i]] += 1
    data, bits = coded_bytes(text), 0
    for i in range(3, len(data)):
        excluded = set()
        for order in (3, 2, 1, 0):
            counts = context_counts.get(data[i - order : i])
            if not counts:
                continue
            denominator = sum(
                n for byte, n in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(denominator / (counts[data[i]] or len(counts)))
            if counts[data[i]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits / (len(data) - 3)


def test_code_lengths_match_reference_ppm_coder(spark, models):
    texts = [
        generate_text(50, 40),
        generate_text(51, 40, "east").upper(),
        "¿Qué? 12 jazz 日本",
        "a",
        "  th",
    ]
    actual = collect_by_id(
        identify_languages(make_documents(spark, texts), models),
        "lang_pred",
        "bits_per_byte",
    )
    for i, text in enumerate(texts):
        bits_per_byte = {
            language: reference_bits_per_byte(
                [sample for sample, lang in TRAINING_SAMPLES if lang == language], text
            )
            for language in SYLLABLES
        }
        assert actual[i] == (
            min(bits_per_byte, key=bits_per_byte.get),
            pytest.approx(min(bits_per_byte.values())),
        )


@pytest.mark.parametrize("max_nodes", [600, 500_000])
def test_probabilities_sum_to_one_for_each_context(spark, training, max_nodes):
    models = fit_language_models(training, max_nodes=max_nodes)
    ngrams = np.array(
        [
            (int.from_bytes(context) << 8) + np.arange(256)
            for context in (b" th", b"ung", b"zzz", b"\0\0\0")
        ]
    )
    bits = {language: np.zeros(ngrams.size) for language in SYLLABLES}
    for shard in models.shelves:
        for language, tree in models.trees_on(shard).items():
            bits[language] += code_lengths(tree, ngrams.ravel()) * np.isin(
                (ngrams.ravel() >> 8) % 256, shard[language]
            )
    for language in SYLLABLES:
        assert np.exp2(-bits[language]).reshape(ngrams.shape).sum(
            axis=1
        ) == pytest.approx(1)


def test_sharded_models_match_unsharded_models(spark, training, models):
    texts = [
        generate_text(50, 40),
        generate_text(50, 40),
        generate_text(51, 40, "east").upper(),
        "¿Qué? 12 jazz 日本",
        "a",
        "42",
        "",
        None,
    ]
    docs = make_documents(spark, texts)
    output_columns = ("lang_pred", "score", "bits_per_byte")
    expected = collect_by_id(identify_languages(docs, models), *output_columns)
    sharded_models = fit_language_models(training, max_nodes=600)
    assert sum(map(len, sharded_models.shelves)) > len(SYLLABLES)
    assert (
        collect_by_id(identify_languages(docs, sharded_models), *output_columns)
        == expected
    )


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, models):
    languages = [language for language in SYLLABLES for _ in range(30)]
    texts = [
        generate_text(100 + i, 6, language) for i, language in enumerate(languages)
    ]
    actual = collect_by_id(
        identify_languages(make_documents(spark, texts, lang="wrong"), models),
        "lang_pred",
    )
    assert actual == dict(enumerate(languages))


def test_language_is_undetermined_for_non_alphabetic_texts_or_empty_models(
    spark, models
):
    docs = make_documents(
        spark, [None, "", "123 !? €", generate_text(1, 20)], lang=None
    )
    actual = collect_by_id(identify_languages(docs, models), "lang_pred", "score")
    assert [actual[i] for i in range(3)] == [("und", 0.0)] * 3
    assert set(
        collect_by_id(
            identify_languages(docs, fit_language_models(docs)), "lang_pred"
        ).values()
    ) == {"und"}


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, ["same words", "same words"], lang=["b", "a"])
    actual = collect_by_id(
        identify_languages(docs, fit_language_models(docs)), "lang_pred", "score"
    )
    assert actual == {0: ("a", 0.5), 1: ("a", 0.5)}


def test_filter_drops_unknown_language_and_non_alphabetic_texts_and_fills_labels(
    spark, models
):
    docs = make_documents(
        spark,
        [generate_text(9, 50, "south"), "Это совсем другой язык", "42", None],
        lang=None,
    )
    assert collect_by_id(keep_identified(docs, models), "lang") == {0: "south"}


def test_filter_without_labels_drops_only_non_alphabetic_texts_and_warns(spark, caplog):
    docs = make_documents(spark, [generate_text(9, 50), "42", None], lang=None)
    assert collect_by_id(keep_identified(docs, fit_language_models(docs)), "lang") == {
        0: None
    }
    assert "No text has a language" in caplog.text

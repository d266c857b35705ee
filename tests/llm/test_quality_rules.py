import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from hashmark.llm import quality_rules
from hashmark.llm.quality_rules import (
    COUNT_COLUMNS,
    DISTANCE_COLUMNS,
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.samples import collect_by_id, make_documents, generate_text, split_words


@pytest.fixture(scope="module")
def references(spark):
    languages = ["north", "south"] * 20
    return fit_language_profiles(
        make_documents(
            spark,
            [generate_text(i, 200, language) for i, language in enumerate(languages)],
            lang=languages,
        ),
        8,
    )


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark, references):
    texts = [
        None,
        "",
        "a a a a",
        "a b c\na b c\n\n \n \na b c \nA b c",
        "é😀\x00 <#|> \x0b ",
        "x y",
        "z x y z",
    ]
    texts += [
        generate_text(1, 3000),
        generate_text(2, 40) + "\n" + generate_text(2, 40),
        "longerthaneightbytes1 longerthaneightbytes2 " * 3,
    ]
    actual = collect_by_id(
        evaluate_quality(make_documents(spark, texts), references), *COUNT_COLUMNS
    )
    assert actual == {i: brute_force_metrics(text) for i, text in enumerate(texts)}


def test_jensen_shannon_distance_matches_definition():
    observed = [0.5, 0.5, 0.0]
    reference = [0.1, 0.6, 0.3]
    kl_to_mixture = lambda p, q: sum(
        x * math.log2(2 * x / (x + y)) for x, y in zip(p, q, strict=True) if x
    )
    expected = math.sqrt(
        (kl_to_mixture(observed, reference) + kl_to_mixture(reference, observed)) / 2
    )
    assert jensen_shannon_distance(
        np.array([observed, reference]), np.array(reference)
    ) == pytest.approx([expected, 0])


def test_accepts_unseen_prose_and_rejects_synthetic_noise(spark, references):
    clean_texts = [
        generate_text(100 + i, 50 + 10 * i, ("north", "south")[i % 2])
        for i in range(30)
    ]
    words = generate_text(200, 300).split()
    noisy_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(f"{word} {i * 7919}" for i, word in enumerate(words)),
        " ".join(dict.fromkeys(word for word in words if len(word) > 4)),
    ]
    evaluated = evaluate_quality(
        make_documents(spark, clean_texts + noisy_texts, lang=None), references
    )
    actual = collect_by_id(evaluated, "base_failed", "kept", "nearest_lang")
    assert [actual[i] for i in range(30)] == [
        (False, True, ("north", "south")[i % 2]) for i in range(30)
    ]
    assert [actual[30 + i][:2] for i in range(4)] == [(False, False)] * 4


def test_only_base_rules_apply_without_language_profiles(spark):
    distinct_words = lambda n: " ".join(f"w{i}" for i in range(n))
    half_repeated = f"{distinct_words(75)} {distinct_words(25)}"
    docs = make_documents(
        spark,
        [
            distinct_words(49),
            distinct_words(50),
            half_repeated,
            half_repeated + " w25",
            None,
        ],
        lang=None,
    )
    actual = collect_by_id(
        evaluate_quality(docs, fit_language_profiles(docs)), "kept", "class_distance"
    )
    assert actual == {
        i: (is_kept, None)
        for i, is_kept in enumerate([False, True, True, False, False])
    }


def test_profiles_distances_and_filter_results_match_brute_force(spark):
    def char_class_distribution(text):
        char_classes = quality_rules.CHARACTER_CLASSES.values()
        return np.array(
            [
                sum(byte in char_class for byte in text.encode())
                for char_class in char_classes
            ]
        ) / len(text)

    def word_distribution(text, top_words):
        counts = [text.lower().split().count(word) for word in top_words]
        return np.array([*counts, len(text.split()) - sum(counts)]) / len(text.split())

    texts = [generate_text(i, 60 + 20 * i) for i in range(9)] + [
        generate_text(9, 90).upper(),
        generate_text(10, 300, "east"),
    ]
    docs = make_documents(spark, texts)
    counts = Counter(" ".join(texts).lower().split())
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:8]
    medians = np.median(
        [np.rint(1000 * char_class_distribution(text)) for text in texts], axis=0
    )
    actual = collect_by_id(
        evaluate_quality(docs, fit_language_profiles(docs, 8)),
        "class_distance",
        "word_distance",
        "kept",
    )
    for i, text in enumerate(texts):
        class_distance = jensen_shannon_distance(
            char_class_distribution(text), medians / medians.sum()
        )
        word_distance = jensen_shannon_distance(
            word_distribution(text, top_words),
            word_distribution(" ".join(texts), top_words),
        )
        sampling_bias = np.array(
            [7 / len("".join(text.split())), 8 / len(text.split())]
        ) / (8 * math.log(2))
        is_kept = (
            np.square([class_distance, word_distance])
            <= np.square([0.2, 0.35]) + sampling_bias
        ).all()
        assert actual[i] == (
            pytest.approx(class_distance),
            pytest.approx(word_distance),
            is_kept,
        ) and is_kept == (i < 9)


def test_scales_to_5000_labels_and_sharding_preserves_results(spark):
    texts = [generate_text(i, 8) for i in range(4999)] + [generate_text(0, 8)]
    profiles = fit_language_profiles(
        make_documents(spark, texts, lang=[f"label {i}" for i in range(5000)])
    )
    docs = make_documents(spark, [*texts[:5], "", None])
    actual = collect_by_id(evaluate_quality(docs, profiles), *DISTANCE_COLUMNS)
    assert [actual[i][0] for i in range(7)] == [
        *(f"label {i}" for i in range(5)),
        None,
        None,
    ]
    assert (
        collect_by_id(
            evaluate_quality(docs, replace(profiles, n_shelves=3)), *DISTANCE_COLUMNS
        )
        == actual
    )

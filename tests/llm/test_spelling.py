"""Test spelling variant grouping against a brute-force search over all edits, using synthetic words."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from hashmark.llm import jobs, spelling
from hashmark.llm.kd_tree import KdTree
from hashmark.llm.spelling import count_words, group_variants, word_occurrences
from tests.llm.brute_force import letter_runs, variant_groups
from tests.llm.samples import make_documents, edge_case_documents, with_clashing_columns
from tests.support import assert_same_rows, make_df, records, collect_rows


def collect_variant_groups(spark, counts):
    return collect_rows(
        group_variants(
            with_clashing_columns(
                make_df(spark, list(counts), word="string", n="bigint")
            )
        )
    )


@pytest.mark.parametrize("surplus, shortfall", [(0, 0), (1, 0), (1, 1)])
def test_range_search_has_full_recall_and_prunes_most_leaves(surplus, shortfall):
    rng = np.random.default_rng(1)
    points = np.unique(rng.multinomial(7, [1 / 12] * 12, 3000), axis=0)
    queries = rng.multinomial(7 + surplus - shortfall, [1 / 12] * 12, 200)
    tree = KdTree.build(points)
    candidates = set(zip(*tree.search(queries, surplus, shortfall), strict=True))
    query_indices, point_indices = np.nonzero(
        np.abs(queries[:, None] - points).sum(axis=2) <= surplus + shortfall
    )
    assert (
        len(query_indices)
        and set(zip(query_indices, tree.leaves_of(points)[point_indices], strict=True))
        <= candidates
    )
    assert len(candidates) < len(queries) * len(points) / 30


@pytest.mark.parametrize("cell_counts", [spelling.CELL_COUNTS, 120])
def test_groups_match_brute_force_with_dense_vocabulary_and_many_anagrams(
    spark, monkeypatch, cell_counts
):
    monkeypatch.setattr(spelling, "CELL_COUNTS", cell_counts)
    monkeypatch.setattr(spelling, "SAMPLED_PER_CELL", 8)
    rng = random.Random(2)
    words = {"".join(rng.choices("abcdé😀", k=rng.randint(1, 7))) for _ in range(3000)}
    words |= {
        "".join(permutation)
        for letters in ("abcdef", "abcdeg")
        for permutation in permutations(letters)
    }
    counts = {word: rng.choice([1, 5, 25, 125, 625]) for word in sorted(words)}
    assert_same_rows(
        collect_variant_groups(spark, counts.items()), variant_groups(counts)
    )


def test_variants_resolve_transitively_to_a_root_and_ties_break_lexicographically(
    spark,
):
    chain = [
        ("colour" + "s" * suffix_length, 5**suffix_length) for suffix_length in range(7)
    ]
    edge_cases = [
        ("cat", 1),
        ("cat", 1),
        ("cät", 10),
        ("cut", 10),
        ("act", 99),
        ("", 9),
        (None, 9),
        ("cot", None),
    ]
    rows = {
        row[0]: row[1:] for row in collect_variant_groups(spark, chain + edge_cases)
    }
    assert rows["colour"] == ("colours", chain[-1][0], 1, 1, 5)
    assert rows["cat"] == ("cut", "cut", 2, 2, 10)
    assert rows["act"] == (None, "act", 99, 0, None)
    assert len(rows) == 7 + 4


def test_very_long_words_are_compared_without_truncation(spark):
    word = "ab" * 150_000
    counts = [
        (word, 50),
        (word[:1001] + word[1002:], 5),
        (word[:-1] + "c", 5),
        (word[::-1], 5),
    ]
    actual = {
        row[0]: (row[1] == word, row[4])
        for row in collect_variant_groups(spark, counts)
    }
    assert [actual[variant] for variant, _ in counts] == [
        (False, 2),
        (True, 1),
        (True, 1),
        (False, 0),
    ]


def test_word_counts_lowercase_only_ascii_and_exclude_short_or_rare_words(spark):
    docs = make_documents(
        spark, ["ÉCOLES, Schools;short " * 5, "rarely " * 4, None, ""]
    )
    assert sorted(collect_rows(count_words(word_occurrences(docs)))) == [
        ("schools", 5),
        ("Écoles", 5),
    ]


def test_handles_edge_case_and_empty_input(spark):
    docs = with_clashing_columns(edge_case_documents(spark))
    counts = Counter(word for row in docs.collect() for word in letter_runs(row.text))
    frequent = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    assert_same_rows(
        collect_rows(group_variants(count_words(word_occurrences(docs)))),
        variant_groups(frequent),
    )
    assert group_variants(count_words(word_occurrences(docs.limit(0)))).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    counts = Counter(
        word
        for row in records(small_dir, "documents")
        for word in letter_runs(row.text)
    )
    frequent = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    assert_same_rows(
        collect_rows(jobs.word_forms(spark, small_dir)), variant_groups(frequent)
    )

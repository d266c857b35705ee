import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm import jaccard_join
from hashmark.llm.components import connected_components
from hashmark.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from hashmark.llm.partenum import shingle_sets, signatures
from hashmark.session import overridden
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    fold,
    generate_text,
    split_words,
)
from tests.support import make_df, collect_rows


def word_shingles(text):
    words = split_words(fold(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts):
    sets = [word_shingles(text) for text in texts]
    bits = {
        shingle: 1 << position for position, shingle in enumerate(set().union(*sets))
    }
    masks, labels = [sum(map(bits.get, shingles)) for shingles in sets], list(
        range(len(texts))
    )
    for a, mask_a in enumerate(masks):
        for b, mask_b in enumerate(masks[:a]):
            is_similar = (
                mask_a
                and 100 * (mask_a & mask_b).bit_count()
                >= 80 * (mask_a | mask_b).bit_count()
            )
            if is_similar and labels[a] != labels[b]:
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return {i: (len(shingles), labels[i]) for i, shingles in enumerate(sets)}


def edited(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([50, 80, 95, 100]),
    st.integers(0, 2**32),
)
def test_sets_at_the_threshold_share_a_signature(
    n_common, split_ratio, threshold_pct, seed
):
    n_different = n_common * (100 - threshold_pct) // threshold_pct
    elements = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_different, np.uint64
    )
    split_index = n_common + round(split_ratio * n_different)
    first = np.sort(elements[:split_index])
    second = np.sort(np.append(elements[:n_common], elements[split_index:]))
    assert set(signatures(first, threshold_pct)) & set(
        signatures(second, threshold_pct)
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé \n\t\x00", max_size=40), min_size=1))
def test_shingle_counts_are_independent_of_other_texts_in_the_batch(texts):
    sizes = [
        len(shingles) for shingles in shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    assert sizes == [len(word_shingles(text)) for text in texts]


def test_groups_match_brute_force_with_boilerplate_clusters_and_chains(
    spark, monkeypatch
):
    rng = random.Random(1)
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 60)
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [edited(base, rng, rng.randint(1, 4)) for _ in range(150)]
    texts += [
        f"{generate_text(100 + i, rng.randint(1, 40))} {boilerplate}" for i in range(80)
    ]
    texts += [" ".join(numbered_words[i : i + 100]) for i in range(0, 300, 8)]
    texts += [
        edited(generate_text(300 + i // 3, 30 + 9 * (i // 3)), rng, i % 3 * 2)
        for i in range(60)
    ]
    texts += [base] * 30 + ["A b", "a  B", "a b c", "É", "é", None, None, "", "", " "]
    rng.shuffle(texts)
    # Use small sizes so the large cluster and its buckets span block and Arrow batch boundaries.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 4096)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "101"}):
        actual = collect_by_id(
            near_duplicate_groups(make_documents(spark, texts)),
            "n_shingles",
            "component_id",
        )
    assert actual == brute_force_groups(texts)


def generate_templated_texts(n_texts, n_values, rng):
    """Generate 200-word texts with 12 random slots. Two texts are near-duplicates if at most four slots differ."""
    word_at = lambda pos: (
        f"slot{pos}is{rng.randrange(n_values)}" if pos % 16 == 10 else f"fixed{pos}"
    )
    return [" ".join(map(word_at, range(200))) for _ in range(n_texts)]


def test_templated_cluster_is_rebucketed_without_losing_matches(spark, monkeypatch):
    texts = generate_templated_texts(1500, 7, random.Random(5))
    row_counts = []
    original_compare = jaccard_join._compare
    compare_spy = lambda blocks, *args: (
        row_counts.append(blocks.count()),
        original_compare(blocks, *args),
    )[1]
    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    actual = collect_by_id(
        near_duplicate_groups(make_documents(spark, texts)),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force_groups(texts)
    assert (
        20
        < sum(doc_id != component_id for doc_id, (_, component_id) in actual.items())
        < 500
    )
    # An all-pairs block comparison would replicate each set about 200 times.
    assert row_counts[-1] < 25 * len(texts)


def test_eighty_percent_similarity_threshold_is_inclusive(spark):
    make_text = lambda prefix, n_shingles: " ".join(
        f"{prefix}{i}" for i in range(n_shingles + 4)
    )
    texts = [
        make_text("a", 80),
        make_text("a", 100),
        make_text("b", 79),
        make_text("b", 100),
    ]
    assert collect_by_id(
        near_duplicate_groups(make_documents(spark, texts)), "component_id"
    ) == {0: 0, 1: 0, 2: 2, 3: 3}


def test_short_texts_colliding_only_on_empty_parts_are_not_grouped(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(9)) for i in range(3000)]
    assert collect_by_id(
        near_duplicate_groups(make_documents(spark, texts)), "component_id"
    ) == {i: i for i in range(3000)}


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    third = generate_text(3, 100)
    rows = [
        (4, first),
        (4, first),
        (9, first + " more"),
        (None, first),
        (None, second),
        (4, third),
        (7, ""),
        (8, ""),
    ]
    docs = make_documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(
        collect_rows(deduplicated.select("doc_id", "text")), key=repr
    ) == sorted([(4, first), (None, second), (4, third), (7, ""), (8, "")], key=repr)


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = list(range(40))
    random.Random(2).shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    actual = dict(
        collect_rows(connected_components(make_df(spark, edges, a="int", b="int")))
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )

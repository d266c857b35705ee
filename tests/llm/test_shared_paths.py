import random
from collections import defaultdict
from itertools import combinations

import pytest

from hashmark.llm.shared_paths import path_buckets, assign_tiles
from tests.support import make_df, collect_rows


def collect_candidate_pairs(spark, sets, threshold_pct, roots=None):
    rows = [
        (key, sorted(shingles), len(shingles), roots[key] if roots else key, 1 / 4)
        for key, shingles in enumerate(sets)
    ]
    sets_df = make_df(
        spark,
        rows,
        key="bigint",
        shingles="array<bigint>",
        size="int",
        root="bigint",
        load="double",
    )
    keys_by_tile = defaultdict(list)
    for key, *tile in collect_rows(assign_tiles(path_buckets(sets_df, threshold_pct))):
        keys_by_tile[tuple(tile)].append(key)
    return {
        pair for keys in keys_by_tile.values() for pair in combinations(sorted(keys), 2)
    }


@pytest.mark.parametrize("percent, n_fixed", [(80, 30), (60, 0)])
def test_candidates_include_all_similar_pairs_regardless_of_size_and_weight(
    spark, percent, n_fixed
):
    rng = random.Random(percent)

    def make_templated_set(set_id):
        values = {slot: rng.randrange(6) for slot in range(1, 7)}
        slot_shingles = {
            1000 * slot + 10 * value + i
            for slot, value in values.items()
            for i in range(3 + value % 3)
            if value
        }
        return {
            *range(n_fixed),
            *slot_shingles,
            *(10**6 + 10 * set_id + i for i in range(rng.randrange(3))),
        }

    sets = [make_templated_set(set_id) for set_id in range(700)]
    sets += [sets[0]] * 20
    all_pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    candidate_pairs = collect_candidate_pairs(spark, sets, percent)
    assert len(similar_pairs) > 250 and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(all_pairs) / 5


def test_candidates_exclude_already_connected_sets(spark):
    sets = [{1, 2, 3}] * 3 + [{7, 8, 9}] * 2
    assert collect_candidate_pairs(spark, sets, 80, roots=[0, 0, 0, 3, 4]) == {(3, 4)}

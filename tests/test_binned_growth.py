"""Test that multi-pass histogram subtraction builds the same tree as exact search, even with very large counts."""

import random

import pytest
from pyspark.sql import functions as F

from hashmark.models import growing
from hashmark.models.growing import grow_exact_tree, grow_trees, build_weighted_samples
from hashmark.models.pipeline import TreeSpec
from tests.support import make_df

SPEC = TreeSpec(["a", "b"], "win", max_depth=3)


def shape(tree, scale=1):
    return {
        n.id: (n.feature, n.row_count // scale, round(n.prediction, 12))
        for n in tree.nodes.values()
    }


@pytest.mark.parametrize("scale", [1, 10**10])
def test_binned_growth_equals_exact_search_when_every_value_has_a_bin(
    spark, monkeypatch, scale
):
    rng = random.Random(4)
    points = [(rng.randrange(9), rng.randrange(5)) for _ in range(400)]
    rows = [(a, b, int(rng.random() < (a + 2 * b) / 18)) for a, b in points]
    samples_df = build_weighted_samples(
        make_df(spark, rows, a="int", b="int", win="int"), SPEC
    )
    monkeypatch.setattr(growing, "HISTOGRAMS_PER_PASS", 1)
    scaled_df = samples_df.withColumns(
        {name: F.col(name) * scale for name in growing.STAT_COLUMNS}
    )
    assert shape(grow_trees(scaled_df, SPEC)[0], scale) == shape(
        grow_exact_tree(samples_df, SPEC)
    )

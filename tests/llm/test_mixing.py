import pytest
from pyspark.sql import functions as F

from hashmark.llm.mixing import (
    assign_round_robin_weights,
    explode_copies,
    plan_mix,
    source_targets,
)
from tests.llm.samples import collect_by_id, make_documents
from tests.support import make_df, collect_rows


def weights(spark, rows):
    return make_df(spark, rows, source="string", weight="double")


def redistribute_shares(sizes, source_weights, budget, max_rate):
    targets, uncapped, remaining = (
        {},
        {source for source in sizes if source_weights.get(source)},
        budget * sum(sizes.values()),
    )
    while True:
        shares = {
            source: remaining
            * source_weights[source]
            / sum(source_weights[other] for other in uncapped)
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if shares[source] > max_rate * sizes[source]
        }
        if not over_cap:
            return dict.fromkeys(sizes, 0) | targets | shares
        targets |= {source: max_rate * sizes[source] for source in over_cap}
        uncapped, remaining = uncapped - over_cap, remaining - sum(
            targets[source] for source in over_cap
        )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "😀", "￮", "a10", "a2", "b"]
    actual = dict(
        collect_rows(
            assign_round_robin_weights(
                make_documents(spark, [""] * 8, source=sources), (3, 1, 2)
            )
        )
    )
    assert actual == {"B": 3, "a10": 1, "a2": 2, "b": 3, "￮": 1, "😀": 2, None: 3}


@pytest.mark.parametrize("budget", [0.1, 1.5, 5])
def test_excess_budget_from_capped_sources_is_redistributed(spark, budget):
    sizes = {"a": 1, "b": 40, "c": 150, "d": 700, None: 300, "blank": 0, "unlisted": 90}
    source_weights = {"a": 3, "b": 1, "c": 2, "d": 0.5, None: 2, "blank": 3}
    docs = make_documents(spark, ["w " * n for n in sizes.values()], source=list(sizes))
    weights_df = weights(
        spark, [*(source_weights | {"c": 1}).items(), ("c", 1), ("absent", 9)]
    )
    actual = {
        row.source: row.target
        for row in source_targets(docs, weights_df, budget, 2.0).collect()
    }
    assert actual == pytest.approx(
        redistribute_shares(sizes, source_weights, budget, 2.0)
    )


def test_sampling_meets_targets_and_is_deterministic(spark):
    sources = ["big"] * 6000 + ["small"] * 2000
    docs = make_documents(
        spark, ["w " * (1 + i % 7) for i in range(8000)], source=sources
    )
    weights_df = weights(spark, [("big", 1), ("small", 2)])
    mix_plan = plan_mix(docs, weights_df)
    totals = (
        explode_copies(mix_plan)
        .groupBy("source", "target")
        .agg(F.sum("size"), F.max("copy_no"))
    )
    assert {row[0]: row[3] for row in totals.collect()} == {"big": 1, "small": 3}
    for _, target, sampled_size, _ in totals.collect():
        assert sampled_size == pytest.approx(target, rel=0.05)
    copies = collect_by_id(mix_plan, "copies")
    assert set(copies.values()) == {0, 1, 2, 3}
    assert collect_by_id(plan_mix(docs.repartition(7), weights_df), "copies") == copies
    assert collect_by_id(plan_mix(docs, weights_df, seed=1), "copies") != copies


def test_null_and_blank_texts_use_their_source_sampling_rate(spark):
    docs = make_documents(spark, ["a b", None, " ", None], source=["x", "x", "y", None])
    mix_plan = plan_mix(docs, assign_round_robin_weights(docs, [1]), budget=2)
    assert collect_by_id(mix_plan, "size", "copies") == {
        0: (2, 2),
        1: (0, 2),
        2: (0, 0),
        3: (0, 0),
    }

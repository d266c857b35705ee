import bisect
import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hashmark.football import FEATURES
from hashmark.functions.features import binary_label
from hashmark.operators.grouping import repartition_by_key_range, get_latest_rows
from hashmark.operators.histograms import compute_column_histogram, compare_columns
from hashmark.operators.joins import broadcast_if_small, join_dimension, join_groups
from hashmark.operators.ranking import (
    filter_top_k_candidates,
    rank_rows,
    sort_rows,
    get_top_k,
)
from hashmark.operators.running import (
    PARTITION_ID_COL,
    with_row_number,
    with_running_totals,
    sort_into_partitions,
)
from hashmark.operators.statistics import (
    approximate_distinct_counts,
    compute_correlations,
    summarize_columns,
)
from hashmark.plans import profiles
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    records,
    collect_rows,
)

few_examples = settings(
    max_examples=8,
    derandomize=True,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)


def make_double_df(spark, values):
    return make_df(spark, [(value,) for value in values], x="double")


def assert_near_quantile(value, quantile, sorted_values):
    assert value in sorted_values
    assert (
        bisect.bisect_left(sorted_values, value)
        <= (quantile + 0.002) * len(sorted_values) + 1
    )
    assert (
        bisect.bisect_right(sorted_values, value)
        >= (quantile - 0.002) * len(sorted_values) - 1
    )


def test_binary_label_requires_exact_match(spark):
    codes_df = make_df(
        spark, [(code,) for code in ("W", "L", "T", "w", "W ", "", None)], code="string"
    )
    assert [
        r[0] for r in codes_df.select(binary_label(F.col("code"), "W")).collect()
    ] == [1] + [0] * 6


def test_join_dimension_drops_null_and_unmatched_keys_and_fans_out_duplicates(spark):
    fact_df = make_df(spark, [(None,), (1,), (2,), (3,)], id="int")
    dim_df = make_df(
        spark, [(None, "n"), (1, "a"), (1, "b"), (2, "c")], id="int", name="string"
    )
    assert_same_rows(
        collect_rows(join_dimension(fact_df, dim_df, "id")),
        [(1, "a"), (1, "b"), (2, "c")],
    )
    assert collect_rows(
        join_dimension(fact_df, dim_df, "id", F.col("name") == "b")
    ) == [(1, "b")]


@pytest.mark.usefixtures("like_a_large_table")
def test_groups_are_broadcast_only_below_size_threshold(spark):
    df = make_df(spark, [(None,), ("a",), ("k" * 5000,)], key="string")
    for threshold, expect_broadcast in ((10_000, True), (1_000, False)):
        joined_df = join_groups(
            df, broadcast_if_small(df.groupBy("key").count(), threshold), ["key"]
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == 3


def test_get_latest_rows_keeps_entire_row_and_breaks_ties_by_greatest_row(spark):
    rows = [
        (1, 5.0, 1),
        (1, None, 2),
        (2, 9.0, None),
        (2, 1.0, 0),
        (3, math.inf, 4),
        (3, math.nan, 4),
        (3, None, 4),
    ]
    latest_df = get_latest_rows(
        make_df(spark, rows, id="int", x="double", at="int"), ["id"], "at"
    )
    assert_same_rows(
        collect_rows(latest_df), [(1, None, 2), (2, 1.0, 0), (3, math.nan, 4)]
    )


@pytest.mark.parametrize(
    ("n_rows", "n_hot"), [(0, 0), (1, 0), (300, 0), (300, 300), (0, 300)]
)
def test_range_partitioning_preserves_latest_rows(spark, n_rows, n_hot):
    rng = random.Random(0)
    values = [None, -1, 0, 1, 2]
    keys = ["team", "id"]
    rows = [tuple(rng.choices(values, k=4)) for _ in range(n_rows)]
    rows += [
        (team, 1, *rng.choices(values, k=2)) for team in (None, 1) for _ in range(n_hot)
    ]
    reports_df = make_df(spark, 2 * rows, team="int", id="int", x="int", at="int")
    latest_df = get_latest_rows(
        repartition_by_key_range(reports_df, keys, "at"), keys, "at"
    )
    assert latest_df.dtypes == reports_df.dtypes
    assert_same_rows(
        collect_rows(latest_df), collect_rows(get_latest_rows(reports_df, keys, "at"))
    )


@pytest.mark.parametrize(
    "game", ["id", "if(id % 5 = 0, 0, id)"], ids=["hot group", "hot key"]
)
def test_range_partitioning_bounds_partition_size_under_skew(spark, game):
    team = "if(id % 5 = 0, 0, id % 97)"
    reports_df = spark.range(24_000, numPartitions=8).selectExpr(
        f"{team} AS team", f"{game} AS game", "id AS at"
    )
    partitioned_df = repartition_by_key_range(reports_df, ["team", "game"], "at")
    assert (
        max(
            n
            for _, n in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2_000
    )


def test_top_k_numbers_rows_and_breaks_ties_by_secondary_sort_keys(spark):
    rows = [(63, "b"), (None, "a"), (158, "z"), (63, "a"), (38, "c"), (63, "a")]
    top_df = get_top_k(
        make_df(spark, rows, yards="int", name="string"), [F.desc("yards"), "name"], 4
    )
    assert collect_rows(top_df) == [
        (1, 158, "z"),
        (2, 63, "a"),
        (3, 63, "a"),
        (4, 63, "b"),
    ]


def test_top_k_candidates_include_ties_and_all_rows_of_low_cardinality_groups(spark):
    expected = [
        ("a", 9),
        ("a", 9),
        ("a", 7),
        ("a", 7),
        (None, 3),
        (None, 2),
        ("b", 1),
        ("b", 1),
        ("b", None),
    ]
    df = make_df(
        spark, [*expected, ("a", 6), ("a", None), (None, 1)], team="string", yards="int"
    )
    assert_same_rows(
        collect_rows(filter_top_k_candidates(df, ["team"], "yards", 2)), expected
    )


@pytest.mark.usefixtures("like_a_large_table")
def test_sort_distributes_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=16).select(F.lit(0).alias("x"))
    skewed_df = skewed_df.unionByName(spark.range(100).toDF("x"))
    partition_sizes = [
        n
        for _, n in sort_into_partitions(skewed_df, ["x"])
        .groupBy(PARTITION_ID_COL)
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 3000
    sorted_values = [x for (x,) in sort_rows(skewed_df, [F.desc("x")]).collect()]
    assert (
        sorted_values == sorted(sorted_values, reverse=True)
        and len(sorted_values) == 8100
    )


@pytest.mark.usefixtures("like_a_large_table")
@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 1, 2]), st.none() | st.integers(-2, 4)),
        max_size=60,
    )
)
def test_ranks_match_reference_sort(spark, rows):
    ranked_df = rank_rows(
        make_df(spark, rows, team="int", x="int"), "x", "rank", by=["team"]
    )
    expected = []
    for team in {team for team, _ in rows}:
        sorted_values = sorted(
            (x for t, x in rows if t == team), key=lambda x: (x is None, -(x or 0))
        )
        expected += [
            (team, x, i + 1, sorted_values.index(x) + 1)
            for i, x in enumerate(sorted_values)
        ]
    assert_same_rows(
        collect_rows(ranked_df.select("team", "x", "list_pos", "rank")), expected
    )


@pytest.mark.usefixtures("like_a_large_table")
def test_global_row_numbers_are_consecutive(spark):
    numbered_df = with_row_number(spark.range(1000, numPartitions=7), [F.desc("id")])
    assert_same_rows(collect_rows(numbered_df), [(i, 1000 - i) for i in range(1000)])


@pytest.mark.usefixtures("like_a_large_table")
def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(0)
    group_sizes = {None: 3, "hot": 300, "z": 40}
    rows = [
        (g, float(v), rng.randint(1, 9))
        for g, size in group_sizes.items()
        for v in range(size)
    ]
    totals_df = with_running_totals(
        make_df(spark, rows, g="string", v="double", n="bigint"), ["g"], "v", ["n"]
    )
    expected = [
        (
            group,
            value,
            value - 1 if value else None,
            sum(n for g, v, n in rows if g == group and v < value),
            sum(n for g, _, n in rows if g == group),
        )
        for group, value, _ in rows
    ]
    assert_same_rows(
        collect_rows(totals_df.select("g", "v", "previous", "n_before", "n_total")),
        expected,
    )
    assert totals_df.filter("g = 'hot'").select(PARTITION_ID_COL).distinct().count() > 1


def test_histogram_includes_maximum_in_last_bin(spark):
    histogram_df = compute_column_histogram(
        make_double_df(spark, map(float, range(11))), "x", 5
    )
    assert sorted(collect_rows(histogram_df)) == [
        (i, 2.0 * i, 2.0 * i + 2, n) for i, n in enumerate([2, 2, 2, 2, 3])
    ]


def test_histogram_has_one_bin_for_constant_and_none_without_finite_values(spark):
    assert collect_rows(
        compute_column_histogram(make_double_df(spark, [4.0, 4.0, None]), "x", 5)
    ) == [(0, 4.0, 4.0, 2)]
    assert (
        collect_rows(
            compute_column_histogram(
                make_double_df(spark, [None, math.nan, math.inf]), "x", 5
            )
        )
        == []
    )


def test_compared_columns_share_bin_edges_including_all_null_columns(spark):
    df = make_df(
        spark, [(0, 9, None), (1, 10, None)], low="int", high="int", none="int"
    )
    counts_df = compare_columns(df, [(["low", "high", "none"], 2), (["none"], 3)])
    expected = {"low": (2, 0), "high": (0, 2), "none": (0, 0)}
    assert_same_rows(
        collect_rows(counts_df),
        [
            (1, name, i, 5.0 * i, 5.0 * i + 5, n[i])
            for name, n in expected.items()
            for i in (0, 1)
        ],
    )


@few_examples
@given(
    st.lists(st.none() | st.floats(-1e12, 1e12) | st.just(math.nan), max_size=30),
    st.integers(1, 9),
)
def test_bin_counts_sum_to_finite_value_count(spark, values, n_bins):
    finite_values = [
        value for value in values if value is not None and math.isfinite(value)
    ]
    assert sum(
        row.n
        for row in compute_column_histogram(
            make_double_df(spark, values), "x", n_bins
        ).collect()
    ) == len(finite_values)


def test_summary_handles_single_value_and_all_null_columns(spark):
    df = make_df(spark, [(2.5, None), (math.nan, None)], one="double", none="double")
    assert_same_rows(
        collect_rows(summarize_columns(df, ["one", "none"])),
        [
            ("one", 0, 1, 1, 1, 2.5, 2.5, 2.5, 2.5, None),
            ("none", 2, 0, 0, 0, *[None] * 5),
        ],
    )


def test_correlations_handle_large_offsets_extreme_values_and_constants(spark):
    rows = [(1e9 + i, -1e200 * i, 0.1) for i in range(5)]
    result_df = compute_correlations(
        make_df(spark, rows, a="double", b="double", c="double"), ["a", "b", "c"]
    )
    assert_same_rows(
        collect_rows(result_df),
        [("a", "b", 5, -1.0), ("a", "c", 5, None), ("b", "c", 5, None)],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_feature_bin_edges_are_within_quantile_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values_by_feature = defaultdict(list)
    for game in records(data_dir, "game_stats"):
        for feature in FEATURES:
            if (value := getattr(game, feature)) is not None and math.isfinite(value):
                bisect.insort(values_by_feature[feature], value)
    bin_edges = profiles.approx_feature_bins(spark, data_dir).collect()
    assert Counter(row.feature for row in bin_edges) == dict.fromkeys(
        values_by_feature, 31
    )
    for row in bin_edges:
        assert row.n_values == len(values_by_feature[row.feature])
        assert_near_quantile(
            row.cut_value, row.cut_no / 32, values_by_feature[row.feature]
        )


@pytest.mark.usefixtures("like_a_large_table")
@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_rushing_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    yards_by_group = defaultdict(list)
    for player in records(data_dir, "player"):
        if player.rushing_yards is not None:
            bisect.insort(
                yards_by_group[player.team_id, player.field_position],
                player.rushing_yards,
            )
    result = profiles.approx_team_rushing_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_values for row in result} == {
        g: len(v) for g, v in yards_by_group.items()
    }
    for row in result:
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(value, quantile, yards_by_group[row[:2]])


def test_small_distinct_counts_are_exact(spark, odd_dir):
    ids_by_group = defaultdict(list)
    for player in records(odd_dir, "player"):
        if None not in (player.team_id, player.season, player.player_id):
            ids_by_group[player.team_id, player.season].append(player.player_id)
            ids_by_group[player.team_id, None].append(player.player_id)
    expected = [
        (*group, len(values), len(set(values)))
        for group, values in ids_by_group.items()
    ]
    assert_same_rows(
        collect_rows(profiles.approx_distinct_players(spark, odd_dir)), expected
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    ids_df = spark.range(300_000, numPartitions=1).selectExpr(
        "1 AS team", "id % 3 AS season", "id div 2 AS id"
    )

    def estimate_by_season(df):
        result_df = approximate_distinct_counts(
            df, ["team"], "season", "id", "estimate"
        )
        return dict(collect_rows(result_df.select("season", "estimate")))

    baseline = estimate_by_season(ids_df)
    assert baseline == estimate_by_season(ids_df.union(ids_df).repartition(5))
    assert baseline == pytest.approx(
        {0: 100_000, 1: 100_000, 2: 100_000, None: 150_000}, rel=0.05
    )

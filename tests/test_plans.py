"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

from hashmark.football import FEATURES
from hashmark.plans import leaderboards, profiles, reports, versions
from hashmark.serving.decoding import parse_payloads
from hashmark.workspace import read_table
from tests.support import physical_plan


def scanned_columns(plan):
    """Return the set of columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_leaderboard_pushes_down_filter_and_avoids_global_sort(spark, small_dir):
    plan = physical_plan(leaderboards.team_rushing_leaderboard(spark, small_dir))
    assert "EqualTo(team_short,SF)" in plan and "TakeOrderedAndProject" in plan
    assert scanned_columns(plan) == [
        {"team_id", *leaderboards.PLAYER_GAME_COLUMNS},
        {"team_id", "team_short"},
    ]
    assert count_shuffles(plan) == 0


def test_team_leaderboards_apply_window_group_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(leaderboards.all_team_leaderboards(spark, small_dir))
    assert re.search(r"row_number\(\), 20, Partial", plan)


def test_global_ranking_avoids_ranking_window_functions(spark, small_dir):
    plan = physical_plan(leaderboards.rank_all_rushing_games(spark, small_dir))
    assert (
        "row_number" not in plan and "rank(" not in plan and "SortMergeJoin" not in plan
    )


def test_season_totals_are_partially_aggregated_in_deduplication_stage(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(
        leaderboards, "rank_rows", lambda totals_df, *_, **__: totals_df
    )
    plan = physical_plan(leaderboards.player_season_leaders(spark, small_dir))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"partitioning\((.*)\)", plan)
    ]
    assert shuffle_keys == [
        ["season", "team_id", "player_id", "game_id"],
        ["season", "team_id", "player_id"],
    ]
    assert "rangepartitioning(season" in plan and len(scanned_columns(plan)) == 1


def test_team_averages_aggregate_before_join(spark, small_dir):
    plan_tree = physical_plan(reports.team_average_points(spark, small_dir)).partition(
        "\n\n"
    )[0]
    assert plan_tree.index("Join") < plan_tree.rindex("HashAggregate")


def test_training_table_prunes_unused_columns(spark, small_dir):
    plan = physical_plan(profiles.training_table(spark, small_dir))
    assert (
        scanned_columns(plan) == [{"win_loss", *FEATURES}] and count_shuffles(plan) == 0
    )


def test_scoring_runs_in_jvm_and_pushes_down_validity_filter(spark, small_dir):
    plan = physical_plan(versions.explain_predictions(spark, small_dir))
    assert "LessThan(yards_per_play,Infinity)" in plan
    assert "Python" not in plan and "Join" not in plan and count_shuffles(plan) == 0


def test_all_versions_are_scored_in_one_scan_without_cross_join(spark, small_dir):
    plan = physical_plan(versions.version_rmse(spark, small_dir))
    assert sum("total_yards" in columns for columns in scanned_columns(plan)) == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_partial_dependence_aggregates_games_before_exploding_intervals(
    spark, small_dir
):
    plan_tree = physical_plan(versions.partial_dependence(spark, small_dir)).partition(
        "\n\n"
    )[0]
    assert "Aggregate" in plan_tree[plan_tree.rindex("Generate") :]


def test_filtering_parsed_requests_does_not_reparse_json(spark, small_dir):
    parsed_df = parse_payloads(
        read_table(spark, small_dir, "scoring_requests"), FEATURES
    )
    filtered_df = parsed_df.filter("problem IS NULL AND layout = 'split'")
    assert physical_plan(filtered_df).count("from_json") == physical_plan(
        parsed_df
    ).count("from_json")

"""Tests for running means over prior rows and opponent lookups."""

from hashmark.operators.history import compute_prior_means, with_opponents
from tests.support import assert_same_rows, make_df, collect_rows


def test_prior_means_use_only_finite_values_from_strictly_earlier_days(spark):
    rows = [
        (1, 1, 1.0),
        (1, 1, 2.0),
        (1, 2, float("nan")),
        (1, 2, 2.0),
        (1, 3, None),
        (1, 5, 99.0),
        (2, 5, 7.0),
    ]
    means_df = compute_prior_means(
        make_df(spark, rows, team="int", day="int", yards="double"),
        ["team"],
        "day",
        ["yards"],
        2,
    )
    expected = [
        (1, 1, 0, None),
        (1, 2, 2, 1.5),
        (1, 3, 3, 1.67),
        (1, 5, 3, 1.67),
        (2, 5, 0, None),
    ]
    assert_same_rows(collect_rows(means_df), expected)


def test_opponent_is_null_unless_game_has_exactly_two_teams(spark):
    one_team = [(1, 1, 0.1)]
    three_teams = [(3, team_id, 0.3) for team_id in range(3)]
    df = make_df(
        spark,
        [*one_team, (2, 1, None), (2, 2, 0.2), *three_teams],
        game="int",
        team="int",
        chance="double",
    )
    expected = [
        (2, 1, None, 2, 0.2),
        (2, 2, 0.2, 1, None),
        *((*row, None, None) for row in one_team + three_teams),
    ]
    assert_same_rows(
        collect_rows(with_opponents(df, "game", "team", "chance")), expected
    )

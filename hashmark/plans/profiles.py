"""Jobs that build the training table and profile the data before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import FEATURES, LABEL, add_win_label, get_valid_games
from hashmark.functions.features import (
    all_finite,
    feature_array,
    first_non_finite_feature,
)
from hashmark.operators.histograms import (
    compute_column_histogram,
    compare_columns,
    compute_histogram,
)
from hashmark.operators.statistics import (
    approximate_bin_edges,
    approximate_distinct_counts,
    compute_correlations,
    compute_group_quantiles,
    summarize_columns,
    value_counts,
)
from hashmark.workspace import Source, read_table

# The four comparison panels, each as (features that share an axis, number of bins).
PANELS = (
    (("total_first_downs", "passing_first_downs"), 15),
    (("yards_per_play", "fumbles"), 6),
    (("total_yards",), 15),
    (("interceptions", "punts"), 8),
)
HISTOGRAM_BINS = 15
TREE_BINS = 32


def training_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the features and win label for every game, without filtering or cleaning."""
    return add_win_label(read_table(spark, source, "game_stats")).select(
        *FEATURES, LABEL
    )


def assemble_features(spark: SparkSession, source: Source) -> DataFrame:
    """Assemble each game's features into an array in model order, or report the first null or non-finite feature."""
    return add_win_label(read_table(spark, source, "game_stats")).select(
        "game_id",
        "team_id",
        F.when(all_finite(FEATURES), feature_array(FEATURES)).alias("features"),
        first_non_finite_feature(FEATURES).alias("bad_feature"),
        LABEL,
    )


def total_yards_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a histogram of team total yards per game."""
    return compute_column_histogram(
        read_table(spark, source, "game_stats"), "total_yards", HISTOGRAM_BINS
    )


def feature_histograms(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the bin counts for the four comparison panels."""
    return compare_columns(read_table(spark, source, "game_stats"), PANELS)


def histograms_by_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each feature's histogram for wins and for all other games, using shared bins."""
    counts = value_counts(training_table(spark, source), FEATURES, keep=[LABEL])
    outcome_filters = {"n_wins": F.col(LABEL) == 1, "n_others": F.col(LABEL) == 0}
    return compute_histogram(counts, ["feature"], HISTOGRAM_BINS, outcome_filters)


def yards_histogram_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Compute histograms of rushing and passing yards, using shared bins within each field position."""
    series_cols = {"n_rushing": "rushing_yards", "n_passing": "passing_yards"}
    players = read_table(spark, source, "player")
    counts = value_counts(players, list(series_cols.values()), keep=["field_position"])
    series_filters = {
        name: F.col("feature") == column for name, column in series_cols.items()
    }
    return compute_histogram(counts, ["field_position"], HISTOGRAM_BINS, series_filters)


def feature_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute missing-value counts and summary statistics for each feature."""
    return summarize_columns(read_table(spark, source, "game_stats"), FEATURES)


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations among the features and the win label, over games valid for training."""
    return compute_correlations(
        get_valid_games(read_table(spark, source, "game_stats")), [*FEATURES, LABEL]
    )


def approx_feature_bins(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature, using the same bin count as tree training."""
    return approximate_bin_edges(
        read_table(spark, source, "game_stats"), FEATURES, TREE_BINS
    )


def approx_team_rushing_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median, p90 and p99 of single-game rushing yards per team and position."""
    players = read_table(spark, source, "player")
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return compute_group_quantiles(
        players, ["team_id", "field_position"], "rushing_yards", probabilities
    )


def approx_distinct_players(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct players per team and season, plus an all-time rollup row per team with a null season."""
    players = read_table(spark, source, "player").dropna(
        subset=["team_id", "season", "player_id"]
    )
    return approximate_distinct_counts(
        players, ["team_id"], "season", "player_id", "approx_players"
    )

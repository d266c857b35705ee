"""Streaming jobs that maintain small reports. State scales with the number of teams and weeks, not games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.football import FEATURES, LABEL, get_valid_games
from hashmark.models.evaluation import error_metrics, outcome_counts
from hashmark.models.scoring import OneTree
from hashmark.models.tree import Tree
from hashmark.operators.grouping import average_by_dimension, aggregate_measure
from hashmark.operators.ranking import (
    POSITION_COL,
    filter_top_k_candidates,
    get_top_k_per_group,
)
from hashmark.sources.tables import SnapshotTable
from hashmark.streaming.job import SummaryJob, TableJob

AVERAGE_COLUMNS = {
    "season": "int",
    "team_id": "bigint",
    "team_long": "string",
    "division": "string",
    "n_rows": "bigint",
    "n_scores": "bigint",
    "avg_points": "double",
}
LEADERBOARD_COLUMNS = {
    "team_id": "bigint",
    POSITION_COL: "int",
    "game_id": "bigint",
    "player_id": "bigint",
    "player_name": "string",
    "rushing_yards": "int",
}
WEEKLY_ERROR_COLUMNS = {
    "week_start": "date",
    "n_rows": "bigint",
    "win_rate": "double",
    "mean_prediction": "double",
    "rmse": "double",
}


class TeamAverages(SummaryJob):
    """Computes each team's average points per season from a stream of games.

    State is a sum and two counts per season and team. Team names are joined after aggregation.
    """

    def __init__(self, spark: SparkSession, root: str, teams_df: DataFrame):
        super().__init__(spark, root)
        self.teams = teams_df
        self.averages = SnapshotTable(spark, f"{self.root}/averages", AVERAGE_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        matched_df = stream_df.join(self.teams, "team_id", "left_semi")
        return aggregate_measure(matched_df, ["season", "team_id"], "points_scored")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        group_cols = ["season", "team_id", "team_long", "division"]
        self.averages.replace(
            average_by_dimension(batch_df, self.teams, "team_id", group_cols).toDF(
                *AVERAGE_COLUMNS
            )
        )

    def result(self) -> DataFrame:
        return self.averages.read()


class TeamLeaderboards(TableJob):
    """Maintains each team's top ``size`` single-game rushing performances from a stream of player reports.

    A row evicted from a leaderboard can never re-enter it, so the stored leaderboards are the only state.
    """

    def __init__(self, spark: SparkSession, root: str, size: int = 20):
        super().__init__(spark, root)
        self.size = size
        self.lists = SnapshotTable(
            spark, f"{self.root}/leaderboards", LEADERBOARD_COLUMNS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        entries_df = stream_df.select(
            *(name for name in LEADERBOARD_COLUMNS if name != POSITION_COL)
        )
        return entries_df.dropna(subset=["team_id", "rushing_yards"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        tiebreakers = map(F.asc_nulls_last, ("game_id", "player_id", "player_name"))
        order_by = [F.desc("rushing_yards"), *tiebreakers]

        def merge_batch(leaderboards_df: DataFrame) -> DataFrame:
            candidates_df = filter_top_k_candidates(
                batch_df, ["team_id"], "rushing_yards", self.size
            )
            entries_df = candidates_df.unionByName(leaderboards_df.drop(POSITION_COL))
            return get_top_k_per_group(
                entries_df, ["team_id"], order_by, self.size
            ).select(*leaderboards_df.columns)

        self.lists.update(merge_batch, batch_id)

    def result(self) -> DataFrame:
        return self.lists.read()


class WeeklyModelError(SummaryJob):
    """Computes a tree's weekly error metrics from a stream of games. Weeks start on Monday.

    State consists of integer counts per week and leaf, so the metrics do not depend on batch boundaries.
    """

    def __init__(self, spark: SparkSession, root: str, tree: Tree):
        super().__init__(spark, root)
        self.scorer = OneTree.of(tree, FEATURES)
        self.weeks = SnapshotTable(spark, f"{self.root}/weeks", WEEKLY_ERROR_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        games_df = get_valid_games(stream_df.filter(F.col("game_date").isNotNull()))
        with_week_df = games_df.withColumn(
            "week_start", F.date_sub("game_date", F.weekday("game_date"))
        )
        return outcome_counts(self.scorer, with_week_df, LABEL, ["week_start"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.replace(
            error_metrics(batch_df, ["week_start"]).select(*WEEKLY_ERROR_COLUMNS)
        )

    def result(self) -> DataFrame:
        return self.weeks.read()

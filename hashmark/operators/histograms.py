"""Compute multiple equal-width histograms in a single scan.

The scan only computes value counts; ranges and bins are derived from those counts. An axis is a group
of values with shared bin edges, and a series is a subset that is counted separately. Null, NaN and
infinite values are skipped, and empty bins are included.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashmark.functions.bins import bin_index, bin_start
from hashmark.functions.columns import sum_where
from hashmark.functions.features import feature_array, is_finite
from hashmark.operators.joins import join_groups, union_all
from hashmark.operators.statistics import value_counts
from hashmark.session import checkpoint_df, create_local_df

BIN_SPEC_COLUMNS = ("_low", "_high", "_bins")
BASELINE_COLUMNS = {
    "feature": "string",
    "_low": "double",
    "_high": "double",
    "_bins": "int",
    "bin": "int",
    "n_baseline": "bigint",
}
# Additive smoothing for every bin, to avoid log(0) on empty bins.
PSEUDO_COUNT = 0.5


def compute_histogram(
    counts_df: DataFrame,
    axis_cols: Sequence[str],
    n_bins: int | Column,
    series: Mapping[str, Column],
) -> DataFrame:
    """Bin ``value_counts`` output per axis, returning bin edges ``lo`` and ``hi`` and a count for each series.

    An axis with one distinct value has a single bin. An axis with no values has no bins.
    """
    counts_df = checkpoint_df(counts_df.filter(is_finite("value")))
    bin_indices = F.expr("sequence(0, if(_low = _high, 0, _bins - 1))")
    binned_df = _count_bins(
        counts_df,
        _compute_bin_specs(counts_df, axis_cols, n_bins),
        axis_cols,
        series,
        bin_indices,
    )
    index = F.col("bin")
    bin_spec = [F.col(name) for name in BIN_SPEC_COLUMNS]
    edges = bin_start(index, *bin_spec).alias("lo"), bin_start(
        index + 1, *bin_spec
    ).alias("hi")
    return binned_df.select(*axis_cols, "bin", *edges, *series)


def compute_column_histogram(df: DataFrame, col_name: str, n_bins: int) -> DataFrame:
    """Return the histogram of one column as ``bin``, ``lo``, ``hi`` and ``n``."""
    counts_df = value_counts(df, [col_name])
    return compute_histogram(counts_df, ["feature"], n_bins, {"n": F.lit(True)}).drop(
        "feature"
    )


def compare_columns(
    df: DataFrame, panels: Sequence[tuple[Sequence[str], int]]
) -> DataFrame:
    """Compute histograms with shared bins per panel. Each panel is a (column names, number of bins) pair.

    Returns ``panel`` (1-based), ``feature``, ``bin``, ``lo``, ``hi`` and ``n``.
    """
    panel_features = [
        (p, name) for p, (names, _) in enumerate(panels, start=1) for name in names
    ]
    panels_df = F.broadcast(
        create_local_df(
            df.sparkSession, panel_features, {"panel": "int", "feature": "string"}
        )
    )
    columns = list(dict.fromkeys(name for _, name in panel_features))
    counts_df = value_counts(df, columns).join(panels_df, "feature")
    n_bins = F.element_at(F.lit([count for _, count in panels]), F.col("panel"))
    series = {
        f"n_{index}": F.col("feature") == name for index, name in enumerate(columns)
    }
    wide_df = compute_histogram(counts_df, ["panel"], n_bins, series)
    count = F.map_from_arrays(F.lit(columns), F.array(*series))[F.col("feature")]
    return wide_df.join(panels_df, "panel").select(
        "panel", "feature", "bin", "lo", "hi", count.alias("n")
    )


def compare_with_baseline(
    tables: Mapping[str, DataFrame],
    baseline_name: str,
    columns: Sequence[str],
    n_bins: int,
) -> DataFrame:
    """Count each table's values per ``feature`` and ``bin``, using bins that span the baseline table's range.

    Bins -1 and ``n_bins`` are the underflow and overflow bins. Columns with fewer than two distinct
    baseline values have no range to bin and are omitted.
    """
    counts_df = union_all(
        value_counts(df, columns).withColumn("table", F.lit(name))
        for name, df in tables.items()
    )
    counts_df = checkpoint_df(counts_df.filter(is_finite("value")))
    series = {name: F.col("table") == name for name in tables}
    bin_specs_df = _compute_bin_specs(
        counts_df.filter(series[baseline_name]), ["feature"], n_bins
    ).filter("_low < _high")
    binned_df = _count_bins(
        counts_df, bin_specs_df, ["feature"], series, F.expr("sequence(-1, _bins)")
    )
    return binned_df.select("feature", "bin", *series)


def compute_baseline_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute the baseline histogram of ``compare_with_baseline``, to store for comparison with future data.

    The result has schema ``BASELINE_COLUMNS`` and at most ``n_bins`` + 2 rows per column, regardless of input size.
    """
    counts_df = checkpoint_df(value_counts(df, columns).filter(is_finite("value")))
    bin_specs_df = _compute_bin_specs(counts_df, ["feature"], n_bins).filter(
        "_low < _high"
    )
    return _count_bins(
        counts_df,
        bin_specs_df,
        ["feature"],
        {"n_baseline": F.lit(True)},
        F.expr("sequence(-1, _bins)"),
    )


def count_in_bins(
    df: DataFrame,
    baseline_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Count finite values per group and ``compute_baseline_bins`` bin, omitting empty bins. ``df`` may be streaming."""
    feature_values = F.explode(
        F.map_from_arrays(F.lit(list(columns)), feature_array(columns))
    ).alias("feature", "value")
    bin_specs_df = F.broadcast(
        baseline_df.filter("bin = 0").select("feature", *BIN_SPEC_COLUMNS)
    )
    values_df = (
        df.select(*group_cols, feature_values)
        .filter(is_finite("value"))
        .join(bin_specs_df, "feature")
    )
    return values_df.groupBy(
        *group_cols,
        "feature",
        bin_index(F.col("value"), *map(F.col, BIN_SPEC_COLUMNS)).alias("bin"),
    ).count()


def compute_psi(
    counts_df: DataFrame, baseline_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) per group and feature from ``count_in_bins`` output.

    Returns ``n_values``, ``n_outside`` (values outside the baseline range) and ``psi``. PSI is the sum over bins of
    (p - q) ln(p / q), where p and q are the group and baseline proportions. By convention, below 0.1 indicates no
    drift and above 0.25 significant drift, given at least a few hundred values.
    """
    keys = [*group_cols, "feature"]
    all_bins_df = (
        counts_df.select(*keys).distinct().join(F.broadcast(baseline_df), "feature")
    )
    filled_df = join_groups(all_bins_df, counts_df, [*keys, "bin"], "left").fillna(
        0, "count"
    )
    smoothed_counts = (F.col(name) + PSEUDO_COUNT for name in ("count", "n_baseline"))
    actual, expected = (
        n / F.sum(n).over(Window.partitionBy(*keys)) for n in smoothed_counts
    )
    terms_df = filled_df.withColumn(
        "term", (actual - expected) * F.log(actual / expected)
    )
    return terms_df.groupBy(*keys).agg(
        F.sum("count").alias("n_values"),
        sum_where(F.expr("bin IN (-1, _bins)"), F.col("count")).alias("n_outside"),
        F.sum("term").alias("psi"),
    )


def _compute_bin_specs(
    counts_df: DataFrame, axis_cols: Sequence[str], n_bins: int | Column
) -> DataFrame:
    bounds_df = counts_df.groupBy(*axis_cols).agg(
        F.min("value").alias("_low"), F.max("value").alias("_high")
    )
    return bounds_df.withColumn("_bins", F.lit(n_bins))


def _count_bins(
    counts_df: DataFrame,
    bin_specs_df: DataFrame,
    axis_cols: Sequence[str],
    series: Mapping[str, Column],
    bin_indices: Column,
) -> DataFrame:
    index = bin_index(F.col("value"), *map(F.col, BIN_SPEC_COLUMNS))
    binned_df = join_groups(counts_df, bin_specs_df, axis_cols).withColumn("bin", index)
    empty_bins_df = bin_specs_df.withColumn("bin", F.explode(bin_indices))
    return (
        binned_df.unionByName(empty_bins_df, allowMissingColumns=True)
        .groupBy(*axis_cols, *BIN_SPEC_COLUMNS, "bin")
        .agg(
            *(
                sum_where(predicate, F.col("count")).alias(name)
                for name, predicate in series.items()
            )
        )
    )

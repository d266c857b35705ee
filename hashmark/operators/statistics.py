"""Column profiling: summary statistics, quantiles, correlations and distinct counts."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import sum_where, quoted
from hashmark.functions.features import is_finite
from hashmark.operators.running import with_running_totals
from hashmark.session import create_local_df

# Bounds the quantile sketch's rank error to 1/2000 of the row count.
QUANTILE_ACCURACY = 2000
# Each partition produces one partial sketch per column, and a single task merges them all.
MAX_PARTIAL_SKETCHES = 20_000
# A distinct-count sketch of 2**14 entries is exact up to that many values and has a standard
# error of 0.8% at higher cardinalities.
SKETCH_LOG_ENTRIES = 14


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``feature`` and a double ``value``."""
    numeric_df = df.selectExpr(
        *keep, *(f"double({quoted(c)}) AS {quoted(c)}" for c in columns)
    )
    return numeric_df.unpivot(list(keep), list(columns), "feature", "value")


def value_counts(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct row of ``unpivot_features`` with its ``count``."""
    return (
        unpivot_features(df, columns, keep).groupBy(*keep, "feature", "value").count()
    )


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact missing-value counts and summary statistics for each column in a single scan."""
    value, n = F.col("value"), F.col("n")
    finite_value = F.when(is_finite("value"), value)
    counts = (
        value_counts(df, columns)
        .withColumn("n", F.when(is_finite("value"), F.col("count")).otherwise(0))
        .withColumn("mass", finite_value * n)
    )
    n_total = F.col("n_total")
    mean = F.try_divide(F.col("mass_total"), n_total)
    lower_median, upper_median = (
        _value_at_rank(F.floor((n_total + offset) / 2)) for offset in (1, 2)
    )
    sum_of_squares = F.sum(n * F.pow(finite_value - mean, 2))
    profile = (
        with_running_totals(counts, ["feature"], "value", ["n", "mass"])
        .groupBy("feature")
        .agg(
            sum_where(value.isNull(), F.col("count")).alias("n_null"),
            sum_where(value.isNotNull() & (n == 0), F.col("count")).alias(
                "n_not_finite"
            ),
            F.sum(n).alias("n_usable"),
            F.count(finite_value).alias("n_distinct"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max(mean).alias("mean_value"),
            (lower_median / 2 + upper_median / 2).alias("median_value"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev_value"),
        )
    )
    features_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], {"feature": "string"}
    )
    count_cols = ["n_null", "n_not_finite", "n_usable", "n_distinct"]
    return features_df.join(profile, "feature", "left").fillna(0, count_cols)


def compute_group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    metric_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles of a low-cardinality metric for each group.

    Counting each distinct value is cheaper than building a sketch per group, and it is exact.
    """
    counts = (
        df.filter(F.col(metric_col).isNotNull())
        .groupBy(*by, F.col(metric_col).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    ranks = {
        name: F.greatest(F.ceil(F.col("n_total") * probability), F.lit(1))
        for name, probability in probabilities.items()
    }
    return (
        with_running_totals(counts, by, "value", ["n"])
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_values"),
            *(_value_at_rank(r).alias(name) for name, r in ranks.items()),
        )
    )


def _value_at_rank(rank: Column) -> Column:
    """Build an aggregate over running totals that returns the value at the given 1-based rank."""
    n_before = F.col("n_before")
    return F.min(
        F.when((n_before < rank) & (rank <= n_before + F.col("n")), F.col("value"))
    )


def approximate_bin_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Estimate the edges between ``n_bins`` equal-frequency bins, using one quantile sketch per column."""
    probabilities = [i / n_bins for i in range(1, n_bins)]
    quantiles = (
        unpivot_features(df, columns)
        .filter(is_finite("value"))
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy("feature")
        .agg(
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "cuts"
            ),
            F.count("*").alias("n_values"),
        )
    )
    return quantiles.select("feature", "n_values", F.posexplode("cuts")).select(
        "feature",
        (F.col("pos") + 1).alias("cut_no"),
        F.col("col").alias("cut_value"),
        "n_values",
    )


def approximate_distinct_counts(
    df: DataFrame, by: Sequence[str], subgroup_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Estimate the distinct count of ``value_col`` per subgroup, with a rollup row for each group.

    The rollup row has a null ``subgroup_col`` and merges the subgroup sketches instead of rescanning
    the input. Theta sketches give the same estimate regardless of input order or duplicates.
    """
    subgroup_sketches = df.groupBy(*by, subgroup_col).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(value_col, SKETCH_LOG_ENTRIES).alias("sketch"),
    )
    merged_sketch = F.theta_union_agg("sketch", SKETCH_LOG_ENTRIES)
    return subgroup_sketches.groupingSets(
        [[*by, subgroup_col], list(by)], *by, subgroup_col
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(merged_sketch).alias(output_col),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair, or null if either column is constant.

    All values must be finite. The first pass computes means and ranges, and the second sums the products
    of the centred, scaled values, which avoids catastrophic cancellation and overflow.
    """
    double_cols = [F.col(name).cast("double") for name in columns]
    n_rows, *column_stats = df.agg(
        F.count("*"), *(F.array(F.avg(x), F.max(x) - F.min(x)) for x in double_cols)
    ).first()
    scaled_cols = {
        name: (x - mean) / value_range
        for name, x, (mean, value_range) in zip(
            columns, double_cols, column_stats, strict=True
        )
        if value_range
    }
    pairs = list(itertools.combinations_with_replacement(scaled_cols, 2))
    dot_products = {}
    if pairs:
        scaled_df = df.select(*(x.alias(name) for name, x in scaled_cols.items()))
        sums = scaled_df.agg(*(F.sum(F.col(a) * F.col(b)) for a, b in pairs)).first()
        dot_products = dict(zip(pairs, sums, strict=True))

    def compute_pearson(a: str, b: str) -> float | None:
        if (a, b) not in dot_products:
            return None
        return max(
            -1.0,
            min(
                1.0,
                dot_products[a, b] / math.sqrt(dot_products[a, a] * dot_products[b, b]),
            ),
        )

    return create_local_df(
        df.sparkSession,
        [
            (a, b, n_rows, compute_pearson(a, b))
            for a, b in itertools.combinations(columns, 2)
        ],
        {
            "variable_a": "string",
            "variable_b": "string",
            "n_rows": "bigint",
            "correlation": "double",
        },
    )

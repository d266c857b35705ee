"""Equal-width binning. Bins are left-closed and right-open, except the last, which includes both edges."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_index(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return the zero-based bin index of ``value``, or -1 below ``low`` and ``n_bins`` above ``high``."""
    in_range_index = F.least(F.floor(n_bins * (value - low) / (high - low)), n_bins - 1)
    return (
        F.when(value < low, -1)
        .when(value > high, n_bins)
        .when(low == high, 0)
        .otherwise(in_range_index)
        .cast("int")
    )


def bin_start(index: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return the lower edge of bin ``index``, or exactly ``high`` for an index past the last bin."""
    return F.when(index >= n_bins, high).otherwise(low + index * (high - low) / n_bins)

"""Tests for the population stability index (PSI) and the daily drift stream."""

import math
import shutil

import pyarrow.parquet as pq
import pytest

from hashmark.football import TABLES
from hashmark.operators.histograms import (
    compute_baseline_bins,
    count_in_bins,
    compute_psi,
)
from hashmark.plans import streams
from hashmark.plans.serving_sql import DAILY_REQUEST_DRIFT
from hashmark.streaming.job import parquet_stream
from tests.sample_tables import arrow_table
from tests.support import assert_matches_sql, make_df, records, collect_rows


def test_psi_is_zero_for_baseline_and_includes_empty_and_out_of_range_bins(spark):
    baseline_rows = [("usual", float(x), 7.0) for x in (0, 1, 3, 4)]
    drifted_rows = [(None, x, 7.0) for x in (4.0, 9.0, None, math.nan, math.inf)]
    df = make_df(
        spark,
        baseline_rows + drifted_rows,
        group="string",
        x="double",
        constant="double",
    )
    baseline = compute_baseline_bins(
        df.filter("`group` = 'usual'"), ["x", "constant"], 2
    )
    psi_df = compute_psi(
        count_in_bins(df, baseline, ["x", "constant"], ["group"]), baseline, ["group"]
    )
    proportions = [
        ((n + 0.5) / 4, (n_base + 0.5) / 6)
        for n, n_base in zip((0, 0, 1, 1), (0, 2, 2, 0), strict=True)
    ]
    expected_psi = sum((p - q) * math.log(p / q) for p, q in proportions)
    assert {group: metrics for group, *metrics in collect_rows(psi_df)} == {
        "usual": ["x", 4, 0, 0.0],
        None: ["x", 2, 1, pytest.approx(expected_psi)],
    }


def test_drift_stream_waits_for_games_reuses_baseline_and_ignores_duplicates(
    spark, odd_dir, empty_dir, small_dir, workspace, tmp_path
):
    inbox_dir = shutil.copytree(
        f"{odd_dir}/scoring_requests.parquet", tmp_path / "inbox"
    )
    requests = parquet_stream(
        spark, str(inbox_dir), TABLES["scoring_requests"], files_per_batch=2
    )
    assert (
        collect_rows(streams.request_drift(requests, workspace, source=empty_dir)) == []
    )
    drift_df = streams.request_drift(requests, workspace, source=odd_dir)
    assert not drift_df.isEmpty()
    assert_matches_sql(drift_df, odd_dir, DAILY_REQUEST_DRIFT)

    pq.write_table(
        arrow_table("scoring_requests", records(odd_dir, "scoring_requests")),
        inbox_dir / "all_again",
    )
    assert_matches_sql(
        streams.request_drift(requests, workspace, source=small_dir),
        odd_dir,
        DAILY_REQUEST_DRIFT,
    )

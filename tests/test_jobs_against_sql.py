"""Check that every job expressible in SQL matches its reference query on typical and edge-case tables."""

import pytest

from hashmark.models import evaluation
from hashmark.plans import (
    by_team,
    by_team_sql,
    ingest,
    ingest_sql,
    leaderboards,
    leaderboards_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    serving,
    serving_sql,
    training,
    training_sql,
    versions,
    versions_sql,
)
from tests.support import assert_matches_sql


def is_defined_in(module, name):
    return getattr(getattr(module, name, None), "__module__", None) == module.__name__


def pair_jobs_with_sql(*module_pairs):
    """Pair each job with the SQL constant of the same name in upper case."""
    return [
        pytest.param(getattr(job_module, name.lower()), sql, id=name.lower())
        for job_module, sql_module in module_pairs
        for name, sql in vars(sql_module).items()
        if name.isupper() and is_defined_in(job_module, name.lower())
    ]


MODEL_JOBS = pair_jobs_with_sql((versions, versions_sql), (serving, serving_sql))
JOBS = MODEL_JOBS + pair_jobs_with_sql(
    (by_team, by_team_sql),
    (ingest, ingest_sql),
    (leaderboards, leaderboards_sql),
    (profiles, profiles_sql),
    (reports, reports_sql),
    (training, training_sql),
)


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_matches_sql_on_typical_tables(spark, medium_dir, job, sql):
    assert_matches_sql(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.usefixtures("like_a_large_table")
@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), empty_dir, sql)


@pytest.mark.parametrize(("job", "sql"), MODEL_JOBS)
def test_matches_sql_without_saved_models(spark, no_models_dir, job, sql):
    assert_matches_sql(job(spark, no_models_dir), no_models_dir, sql)


def test_large_run_log_is_scored_in_batches(spark, small_dir, monkeypatch):
    monkeypatch.setattr(evaluation, "NODES_PER_SCAN", 300)
    assert_matches_sql(
        versions.version_rmse(spark, small_dir), small_dir, versions_sql.VERSION_RMSE
    )

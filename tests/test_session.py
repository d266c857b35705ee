from pathlib import Path
from types import SimpleNamespace

import pytest

from hashmark.session import (
    overridden,
    releasing_scratch,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
    stored,
    materialize_with_cleanup,
)


def exists(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        f"{checkpoint_dir}/" in path for path in stored(spark.range(3)).inputFiles()
    )


def test_scratch_cleanup_deletes_only_files_created_in_scope(spark):
    outer_df = stored(spark.range(3))
    with releasing_scratch(spark):
        inner_df = stored(spark.range(3))
        assert inner_df.count() == 3
    assert exists(outer_df) and not exists(inner_df)


def test_materialize_deletes_intermediates_and_keeps_result_until_outer_scope_exits(
    spark,
):
    intermediates = []
    with releasing_scratch(spark):
        result_df = materialize_with_cleanup(
            spark,
            lambda: intermediates.append(stored(spark.range(3))) or intermediates[0],
        )
        assert result_df.count() == 3 and not exists(intermediates[0])
    assert not exists(result_df)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_overridden_config_is_restored_after_exception(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(ZeroDivisionError), overridden(spark, {key: "77"}):
        assert 1 / (int(spark.conf.get(key)) - 77)
    assert spark.conf.get(key) == original_value


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [30, 1, 20]) == [
        30,
        1,
        20,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])

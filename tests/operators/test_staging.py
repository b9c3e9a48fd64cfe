from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from claimloom.operators.staging import (
    temporary_stage,
    get_task_count,
    run_concurrently,
)
from claimloom.session import temporary_default_setting
from claimloom.sources.filesystem import get_shared_dir


def test_temporary_stage_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with temporary_stage(spark.range(5)) as staged_df:
        file_path = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 5
        assert file_path.is_relative_to(urlparse(get_shared_dir(spark)).path)
    assert not file_path.parent.exists()
    assert file_path.parent.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


@pytest.mark.parametrize("partitions", [1, 20_000])
def test_task_count_is_max_of_shuffle_partitions_and_default_parallelism(
    spark, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    assert get_task_count(spark) == max(
        partitions, spark.sparkContext.defaultParallelism
    )


def test_temporary_default_is_unset_on_exit_and_does_not_override_session_config(
    spark, settings
):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with temporary_default_setting(spark, key, "true"):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key, None) is None
    settings({key: "false"})
    with temporary_default_setting(spark, key, "true"):
        assert spark.conf.get(key) == "false"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)

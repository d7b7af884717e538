from pathlib import Path
from unittest.mock import Mock

import pytest

from clickloom.scratch import materialize, new_scratch_path, scratch_scope
from clickloom.session import run_concurrently


def materialize_and_list_files(spark) -> list[Path]:
    return [
        Path(uri.removeprefix("file:"))
        for uri in materialize(spark.range(3), "numbers").inputFiles()
    ]


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_files = materialize_and_list_files(spark)
    with scratch_scope(spark):
        inner_files = materialize_and_list_files(spark)
    assert all(
        path.exists() and path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in outer_files
    )
    assert inner_files and not any(path.exists() for path in inner_files)


def test_concurrent_jobs_inherit_scratch_scope_and_local_properties(spark):
    def run_job(_):
        return spark.sparkContext.getLocalProperty("team"), materialize_and_list_files(
            spark
        )

    spark.sparkContext.setLocalProperty("team", "analytics")
    with scratch_scope(spark):
        results = run_concurrently(spark, run_job, range(2))
    assert [team for team, _ in results] == ["analytics", "analytics"]
    assert not any(path.exists() for _, paths in results for path in paths)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "numbers")

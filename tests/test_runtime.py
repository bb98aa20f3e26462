from types import SimpleNamespace

import pytest

from shoptrail import runtime


def mock_cluster_session(conf: dict[str, str]):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", chosen=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_work_folder_uses_configured_checkpoint_dir_on_cluster():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert runtime.new_work_folder(session, "sample").startswith(
        "hdfs:///shared/sample-"
    )
    assert session.sparkContext.chosen == ["hdfs:///shared"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_cluster_session({}))


def test_run_concurrently_raises_failure_after_other_steps_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

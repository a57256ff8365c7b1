"""Intermediate results belong in the folder that all executors share."""

import pytest

from tickloom.sources import scratch


def test_materialize_reads_back_from_shared_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert {
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    } == {True}


def test_materialize_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.tickloom.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.materialize(spark.range(5), "numbers")

"""Tests for cluster deployment: a shared checkpoint directory and task code serialized by value."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tapeworks.analytics import correlation, moves
from tapeworks.functions import payloads
from tapeworks.sources import files
from tapeworks.sources.workspace import materialize, get_checkpoint_dir


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_temporary_scope_deletes_only_its_own_files(spark):
    unscoped_path = materialize(spark.range(3)).inputFiles()[0]
    with files.temporary_scope(spark):
        scoped_path = materialize(spark.range(3)).inputFiles()[0]
    assert files.exists(spark, unscoped_path) and not files.exists(spark, scoped_path)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_spark)


def test_task_code_deserializes_without_package_installed(tmp_path):
    tasks = [
        payloads._decode_batch,
        moves._propagate_anchors,
        correlation._correlate_tile,
    ]
    script = "import pickle, sys; sys.modules['tapeworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(tasks),
        cwd=tmp_path,
        check=True,
        timeout=60,
    )

"""Tests for batch jobs and their reruns, using synthetic text files on disk."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from shelfwise.runtime import broadcast_with_code, get_checkpoint_folder
from shelfwise.sources import tables


@pytest.fixture
def deliver(tmp_path):
    def write_file(name, text):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_folder(spark)


def test_broadcast_unpickles_without_package_installed(spark, tmp_path):
    broadcast = broadcast_with_code(spark, tables.RATINGS)
    script = (
        f"import pickle; print(pickle.load(open({broadcast._path!r}, 'rb')).schema)"
    )
    output = subprocess.check_output(
        [sys.executable, "-I", "-c", script], cwd=tmp_path, text=True
    )
    assert output.strip() == tables.RATINGS.schema


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)

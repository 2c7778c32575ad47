"""Where jobs checkpoint and write, checked on stand-in session objects."""

from __future__ import annotations

import pytest

from creditstress import workspace


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """Stands in for a SparkSession: only what the workspace helpers read."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_cluster_without_checkpoint_folder_is_an_error():
    with pytest.raises(RuntimeError):
        workspace.checkpoint_dir(_Session("spark://cluster:7077"))


def test_configured_folder_is_used_and_set_on_the_context():
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ck"})
    assert workspace.checkpoint_dir(session) == "hdfs:///shared/ck"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/ck"


def test_local_mode_falls_back_to_a_scratch_folder():
    session = _Session("local[4]")
    path = workspace.checkpoint_dir(session)
    assert path and session.sparkContext.getCheckpointDir() == path


def test_job_folders_are_stable_per_input_root():
    session = _Session("local[4]", {workspace.OUTPUT_ROOT_CONF: "/shared/out/"})
    a = workspace.job_dir(session, "job", "/data/x")
    assert a == workspace.job_dir(session, "job", "/data/x/")
    assert a != workspace.job_dir(session, "job", "/data/y")
    assert a.startswith("/shared/out/job/")

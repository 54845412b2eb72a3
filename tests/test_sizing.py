"""The shared folder for written tables: taken from the session, never a local folder on
a cluster. Sessions here are small stand-ins with the three attributes the code reads."""

from __future__ import annotations

import pytest

from stationkit.sizing import new_table_path, shared_folder


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self._dir = checkpoint_dir
        self.set_to = None

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, folder):
        self.set_to = folder
        self._dir = folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master, conf=None, checkpoint_dir=None):
        self.sparkContext = _Context(master, checkpoint_dir)
        self.conf = _Conf(conf or {})


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_folder(_Session("yarn"))


def test_the_configured_folder_is_used_and_registered():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert shared_folder(session) == "hdfs://nn/shared/ckpt"
    assert session.sparkContext.set_to == "hdfs://nn/shared/ckpt/"
    a, b = new_table_path(session, "t"), new_table_path(session, "t")
    assert a != b and a.startswith("hdfs://nn/shared/ckpt/stationkit/t-")


def test_local_mode_without_a_folder_gets_a_fresh_one():
    session = _Session("local[2]")
    folder = shared_folder(session)
    assert folder and session.sparkContext.set_to == folder

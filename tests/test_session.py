"""Where intermediate data goes when the session names no shared folder."""

from __future__ import annotations

import pytest

from motorlens.session import work_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, registered=None):
        self.master, self.registered = master, registered

    def getCheckpointDir(self):
        return self.registered

    def setCheckpointDir(self, folder):
        self.registered = f"file:{folder}/fresh"


class _Session:
    def __init__(self, conf_value, master, registered=None):
        self.conf, self.sparkContext = _Conf(conf_value), _Context(master, registered)


def test_setting_wins():
    assert work_root(_Session("hdfs:///shared/ck/", "yarn")) == "hdfs:///shared/ck"


def test_registered_folder_is_used():
    assert work_root(_Session(None, "yarn", "hdfs:///ck/abc")) == "hdfs:///ck/abc"


def test_local_mode_registers_a_folder():
    session = _Session(None, "local[2]")
    root = work_root(session)
    assert root.startswith("file:") and session.sparkContext.getCheckpointDir() == root


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        work_root(_Session(None, "yarn"))

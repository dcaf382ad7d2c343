import os

import pytest

from riskline import session


class _Conf:
    def __init__(self, value=None):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == session.CHECKPOINT_CONF else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"
        self.checkpoint_dir = None

    def getConf(self):
        return _Conf()

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_setting_gets_one_folder():
    s = _Session("local[2]")
    root = session.checkpoint_root(s)
    assert os.path.isdir(root) and s.sparkContext.getCheckpointDir() == root
    assert session.checkpoint_root(s) == root
    assert session.work_dir(s, "job").startswith(root)


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("yarn"))

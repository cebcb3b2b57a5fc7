import pytest

from tidewater.session import checkpoint_root


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = "file:" + path


class _Session:
    """Stand-in for a session whose configuration names no checkpoint folder."""

    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_gets_a_fresh_checkpoint_folder():
    session = _Session("local[4]")
    root = checkpoint_root(session)
    assert root.startswith("file:") and session.sparkContext.dir == root


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))

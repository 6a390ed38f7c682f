"""Where jobs write their side outputs."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from govlake.session import shared_dir


def test_cluster_needs_a_shared_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_named_folder_is_used(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_local_session_without_the_setting_keeps_one_folder():
    # The session offers no way to change settings, as Spark refuses to change this one.
    context = SimpleNamespace(master="local[2]", applicationId="local-unset", getCheckpointDir=lambda: "set")
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    folder = shared_dir(session)
    assert os.path.isdir(folder) and shared_dir(session) == folder

"""Workspace folders."""

from __future__ import annotations

from adtally.workspace import checkpoint_root, new_work_dir


def test_work_dirs_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a.startswith(root + "/adtally/job-") and a != b

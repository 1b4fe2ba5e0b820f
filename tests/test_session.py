"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from cartlytics.session import new_run_folder, shared_folder


def test_shared_folder_reads_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark) == configured.rstrip("/")


def test_run_folders_are_new_each_time(spark):
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and a.startswith(shared_folder(spark))

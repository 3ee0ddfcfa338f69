"""Output locations: the shared work folder, per-input folders, stream source paths."""

from __future__ import annotations

import tempfile

from dunning.sources.sinks import output_dir, work_root
from dunning.streaming.upsert import stream_path


def test_work_root_is_the_configured_checkpoint_folder(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_default_outputs_are_separate_per_input_folder(spark):
    a = output_dir(spark, "job", base_dir="/data/a")
    b = output_dir(spark, "job", base_dir="/data/b")
    assert a != b and a.startswith(work_root(spark) + "/job/")
    assert output_dir(spark, "job", base_dir="/data/a/") == a
    assert output_dir(spark, "job", out_dir="/elsewhere/") == "/elsewhere"


def test_stream_path_for_files_and_folders(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    file_path = f"{folder}/phones.parquet"
    open(file_path, "wb").close()
    assert stream_path(file_path) == f"{folder}/phones.parque[t]"
    assert stream_path(folder) == folder

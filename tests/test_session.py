"""Output folders are stable per input folder and live under the session's checkpoint folder."""

from __future__ import annotations

from tunelake.session import dataset_tag, ensure_checkpoint_dir, job_root, shared_root


def test_dataset_tag_is_stable_and_distinct():
    assert dataset_tag("/data/sf0.01") == dataset_tag("/data/sf0.01/")
    assert dataset_tag("/data/sf0.01") != dataset_tag("/other/sf0.01")
    assert "/" not in dataset_tag("/data/sf0.01")


def test_job_folders_sit_under_the_checkpoint_setting(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    app_dir = ensure_checkpoint_dir(spark)
    assert app_dir.replace("file:", "").startswith(configured)
    root = job_root(spark, "/data/sf0.01", "busiest_days")
    assert root.startswith(shared_root(spark)) and root.endswith("/busiest_days")
    assert shared_root(spark).replace("file:", "").startswith(configured)

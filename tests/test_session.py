"""The shared folder comes from the session's checkpoint setting; run folders never repeat."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwell import session
from tickwell.session import RECOMMENDED_CONF, configure, new_run_dir, shared_dir


def test_shared_dir_follows_the_checkpoint_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark).rstrip("/") == configured.rstrip("/")


def test_run_dirs_are_fresh_and_under_the_shared_dir(spark):
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_configure_applies_the_recommended_settings(spark):
    configure(spark)
    for key, value in RECOMMENDED_CONF.items():
        assert spark.conf.get(key) == value


def test_tasks_are_sized_to_the_rows_and_the_settings_come_back(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    keys = (session.SHUFFLE_PARTITIONS, session.SCAN_PARTITIONS, session.MERGED_PARTITION_SIZE)
    before = [spark.conf.get(key, None) for key in keys]
    for rows, partitions in ((5_000, 51), (10, int(spark.conf.get(keys[0])))):
        with session.sized_tasks(spark, rows):
            counts = spark.range(10).groupBy(F.col("id") % 7).count()
            assert f", {partitions}), ENSURE_REQUIREMENTS" in counts._jdf.queryExecution().executedPlan().toString()
        assert [spark.conf.get(key, None) for key in keys] == before
    spark.conf.unset(session.SHUFFLE_PARTITIONS)  # Spark's own default then holds
    try:
        with session.sized_tasks(spark, 100_000):
            assert spark.conf.get(session.SHUFFLE_PARTITIONS) == "1001"
        assert spark.conf.get(session.SHUFFLE_PARTITIONS) == "200"
    finally:
        spark.conf.set(session.SHUFFLE_PARTITIONS, before[0])

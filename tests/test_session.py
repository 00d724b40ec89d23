"""Working tables leave nothing but themselves on the disk."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from pyspark.sql import functions as F

from catalens import session
from catalens.operators import quality
from catalens.session import materialize


def _shuffle_files(spark) -> set[str]:
    root = spark.conf.get("spark.local.dir", None) or os.environ.get("SPARK_LOCAL_DIRS") or tempfile.gettempdir()
    return set(glob.glob(f"{root}/**/blockmgr-*/*/shuffle_*.data", recursive=True))


def test_shuffle_files_go_when_a_table_is_written(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    before = _shuffle_files(spark)
    counts.collect()
    assert _shuffle_files(spark) - before, "a shuffle leaves files where this test looks"
    before = _shuffle_files(spark)
    written = materialize(counts, "counted")
    late = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < late:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert sorted(r["count"] for r in written.collect()) == [100] * 10


def test_validation_deals_more_reviews_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    reviews = spark.range(400).select(
        F.col("id").alias("review_id"), (F.col("id") % 100).cast("string").alias("asin"), F.lit("2006-1-1").alias("review_date"), F.lit("C").alias("customer_id"),
        *(F.lit(1).alias(name) for name in ("rating", "votes", "helpful")), F.timestamp_seconds(F.lit(0)).alias("loaded_at"))
    fixed = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session.settings(spark, fixed):
        quality.write_checked(reviews.unionByName(reviews.where("review_id < 9")), reviews.select("asin"), f"{tmp_path}/checked")
        assert {name: spark.conf.get(name) for name in fixed} == fixed
    assert quality.clean_reviews(spark, f"{tmp_path}/checked").count() == 391
    assert quality.quarantined(spark, f"{tmp_path}/checked").count() == 18
    assert len(glob.glob(f"{tmp_path}/checked/clean=true/*.parquet")) > 1

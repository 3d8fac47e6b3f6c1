"""Helpers for measuring shuffle writes from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from playtally.scratch import materialize

PLAY_COUNT = 60_000


def generate_play_history(spark: SparkSession) -> DataFrame:
    """Generate and materialize plays for 600 users and 400 tracks, with 100 plays per user on one of three days."""
    plays = spark.range(PLAY_COUNT, numPartitions=2).selectExpr(
        "id DIV 100 AS user_id",
        "md5(string(pmod(hash(id), 200) + id DIV 100 % 2 * 200)) AS track_id",
        "timestamp_seconds(1717236000 + id DIV 100 % 3 * 86400 + id % 100 * 180) AS listen_time",
        "'stream' AS record_type",
        "'a.csv' AS source_file",
    )
    return materialize(plays)


def generate_songs(spark: SparkSession) -> DataFrame:
    """Generate one song record for each track in `generate_play_history`."""
    track_exprs = (
        "md5(string(id)) AS track_id",
        "string(id) AS track_name",
        "string(id DIV 200) AS track_genre",
    )
    return spark.range(400).selectExpr(*track_exprs, "180000 AS duration_ms")


@contextmanager
def shuffled(spark: SparkSession, folder: Path) -> Iterator[SimpleNamespace]:
    """Yield the block's shuffle write metrics, `rows` and `bytes`, populated on exit and divided by `PLAY_COUNT`."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    metrics = SimpleNamespace(rows=0, bytes=0)
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if shuffle_write := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
            metrics.rows += shuffle_write["Shuffle Records Written"] / PLAY_COUNT
            metrics.bytes += shuffle_write["Shuffle Bytes Written"] / PLAY_COUNT

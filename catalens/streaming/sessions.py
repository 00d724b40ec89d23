"""Customer sessions kept current as reviews arrive, however late.

Each micro-batch adds its reviews to a log and works out anew all sessions of
the customers that it touches, so a late review that closes a gap joins two
sessions and only the joined one remains. Both the log and the sessions are
written under the batch's number, so a batch that is replayed after a stop
replaces its own rows; copies of a review count once, whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalens.operators import sessions
from catalens.streaming.sinks import UpsertLog

COMPACT_EVERY = 20


def _sessions_log(sink_path: str, compact_every: int = 0) -> UpsertLog:
    return UpsertLog(f"{sink_path}/sessions", ["customer_id"], compact_every)


def start_customer_sessions(
    stream: DataFrame, sink_path: str, checkpoint: str, gap_days: int = 30, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep the sessions of all customers in a table under ``sink_path``."""
    log = _sessions_log(sink_path, compact_every)
    columns = ["session_start", "session_end", "review_count", "products", "mean_rating"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{sink_path}/visits/batch_id={batch_id}"
        sessions.visits(batch).write.mode("overwrite").parquet(own)
        touched = spark.read.parquet(own).select("customer_id").distinct()
        visited = spark.read.parquet(f"{sink_path}/visits").drop("batch_id").join(touched, "customer_id", "left_semi").repartition("customer_id").distinct()
        found = sessions.customer_sessions(visited, gap_days)
        log.write_batch(found.groupBy("customer_id").agg(F.collect_list(F.struct(*columns)).alias("sessions")), batch_id)

    return stream.writeStream.queryName("customer_sessions").option("checkpointLocation", checkpoint).foreachBatch(write).start()


def customer_sessions_table(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per session: the current state of the stream's table."""
    return _sessions_log(sink_path).current(spark).select("customer_id", F.inline("sessions"))

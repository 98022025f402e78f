"""Social users first seen in an interaction stream.

The state is keyed by identity and holds the first delivery that shows it: batch arrival, batch id, record
id. A user is emitted when no state exists, and once more only if an earlier delivery turns up later, as
when a delivered batch is split between two micro-batches. So the result depends neither on where
micro-batches end nor on restarts, and copies and re-deliveries add nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from graphloom.plans.social import user_sides
from graphloom.session import job_dir
from graphloom.sources.feeds import batch_reasons, read_table
from graphloom.streaming.replay import replay_feed
from graphloom.streaming.transfers import state_on_disk

KEY = ["graph_name", "Username", "Service", "IdentityVerified"]
ORDER = ["arrived", "batch_id", "record_id"]
EMITTED = "graph_name string, Username string, Service string, IdentityVerified boolean, arrived long, batch_id long, record_id long"


def first_seen() -> StatefulProcessor:
    """The processor, in a class that travels with the query: the process that sets up its state does not
    import this package."""

    class FirstSeen(StatefulProcessor):
        """Keep the first delivery of an identity and emit it whenever it changes."""

        def init(self, handle: StatefulProcessorHandle) -> None:
            self._first = handle.getValueState("first", "arrived long, batch_id long, record_id long")

        def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
            found = min(min(frame[ORDER].itertuples(index=False, name=None)) for frame in rows)
            known = self._first.get() if self._first.exists() else None
            if known is None or found < tuple(known):
                found = tuple(int(x) for x in found)
                self._first.update(found)
                yield pd.DataFrame([(*key, *found)], columns=[*KEY, *ORDER])

        def close(self) -> None:
            pass

    return FirstSeen()


def start_new_users(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Continuously emit each social user the first time its identity appears in delivered interactions."""
    sides = user_sides(stream.where(F.size(batch_reasons("social_interaction")) == 0)).withColumn("arrived", F.unix_micros("arrived_at"))
    users = sides.select(*KEY, *ORDER).groupBy(*KEY).transformWithStateInPandas(first_seen(), outputStructType=EMITTED, outputMode="append", timeMode="none")
    writer = users.writeStream.format("parquet").outputMode("append").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_on_disk(stream.sparkSession):
        return writer.start()


def read_new_users(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per user, with the record that first shows it."""
    users = spark.read.schema(EMITTED).parquet(out_path)
    return users.groupBy(*KEY).agg(F.min(F.struct(*ORDER))["record_id"].alias("first_record_id"))


def interaction_stream_new_users(spark: SparkSession, root: str) -> DataFrame:
    """Stream the interaction feed and collect each user's first appearance."""
    folder = job_dir(spark, "interaction_stream_new_users")
    stream = replay_feed(read_table(spark, root, "interactions"), read_table(spark, root, "batches"), f"{folder}/deliveries")
    start_new_users(stream, f"{folder}/users", f"{folder}/checkpoint").awaitTermination()
    return read_new_users(spark, f"{folder}/users")


INTERACTION_STREAM_NEW_USERS_SQL = """
WITH r AS (
  SELECT t.*, b.arrived_at, b.graph_name FROM interactions t JOIN batches b ON t.batch_id = b.batch_id
  WHERE coalesce(b.graph_name, '') <> '' AND b.transition_name = 'social_interaction'),
sides AS (
  SELECT graph_name, LeftUsername AS Username,
         CASE WHEN coalesce(LeftService, '') = '' THEN 'BigCorpChat' ELSE LeftService END AS Service,
         coalesce(LeftIdentityVerified, false) AS IdentityVerified, arrived_at, batch_id, record_id
  FROM r WHERE coalesce(LeftUsername, '') <> ''
  UNION ALL
  SELECT graph_name, RightUsername, CASE WHEN coalesce(RightService, '') = '' THEN 'BigCorpChat' ELSE RightService END,
         coalesce(RightIdentityVerified, false), arrived_at, batch_id, record_id
  FROM r WHERE coalesce(RightUsername, '') <> '')
SELECT graph_name, Username, Service, IdentityVerified, arg_min(record_id, (arrived_at, batch_id, record_id)) AS first_record_id
FROM sides GROUP BY ALL
"""

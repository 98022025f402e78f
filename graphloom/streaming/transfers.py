"""Transfer records arriving as a stream, each row with its batch's context.

* :func:`start_subgraph_dump`: stateless mapping of each arriving record to a subgraph document,
  appended to a JSON sink. The file sink and the checkpoint make it exactly-once; the only state is
  the set of record ids already emitted, so copies and re-deliveries give no second document.
* :func:`start_ingest`: the full load per micro-batch. A micro-batch is one load of the store: it reads what
  earlier ones committed and replaces its own earlier attempt, so a restart or a retry adds nothing.

Where one micro-batch ends and the next begins changes no result. A vertex is created by the micro-batch that
shows it first, but the record it is counted for is the first by arrival: every micro-batch notes
its first use of each vertex, and :func:`read_ingest_summary` takes the earliest.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.operators.merge import unseen
from graphloom.plans import transfer as T
from graphloom.plans.documents import read_documents, subgraph_documents
from graphloom.session import job_dir
from graphloom.sources.feeds import first_delivery, read_table
from graphloom.sources.sinks import GraphStore
from graphloom.streaming.replay import replay_feed

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB rather than in memory."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def start_subgraph_dump(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Continuously turn arriving transfer rows into one subgraph document per good record."""
    documents = subgraph_documents(T.transfer_subgraphs(stream.dropDuplicates(["record_id"]), with_batches=False), T.TRANSFER)
    writer = documents.writeStream.format("json").outputMode("append").option("path", out_path).option("compression", "gzip").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(stream.sparkSession):
        return writer.start()


def ingest_epoch(spark: SparkSession, rows: DataFrame, epoch: int, base_index: DataFrame, root: str,
                 run_at: _dt.datetime | str | None = None) -> None:
    """Load one micro-batch of delivered transfer rows on top of what earlier epochs committed."""
    store = GraphStore(root, epoch=epoch)
    records = first_delivery(rows)
    done = store.read(spark, "summary", before=epoch)
    if done is not None:
        records = unseen(records, done.where("counted is null"), ["record_id"])
    columns = ["identity", "vertex_id", "graph_name", "batch_id"]
    first_id = (base_index.agg(F.max("vertex_id")).first()[0] or 0) + 1
    index, next_id = base_index.select(*columns), first_id
    if done is not None:
        index = index.unionByName(store.read(spark, "identity_index", before=epoch).select(*columns))
        next_id = store.read(spark, "id_marks", before=epoch).agg(F.max("next_id")).first()[0]
    T.load_transfers(spark, records, index, store, run_at=run_at, next_id=next_id, first_id=first_id)


def start_ingest(stream: DataFrame, base_index: DataFrame, root: str, checkpoint: str,
                 run_at: _dt.datetime | str | None = None, available_now: bool = True) -> StreamingQuery:
    """Continuously load arriving transfer rows into the graph under ``root``."""
    spark = stream.sparkSession

    def each(rows: DataFrame, epoch: int) -> None:
        ingest_epoch(spark, rows, epoch, base_index, root, run_at)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_epoch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch that held rows: records loaded or rejected, vertices and edges written, as its writing tasks
    counted them. Rows that only repeat earlier records count nowhere."""
    store = GraphStore(root)
    counts = T.metrics_in(spark, store, by="epoch")
    return (store.read(spark, "id_marks").select("epoch").join(counts, "epoch", "left").na.fill(0)
            .select(F.col("epoch").alias("micro_batch"), "records", "rejected", "new_vertices", "edges"))


def read_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per record loaded by the stream so far; each new vertex counts for the first record that uses it."""
    store = GraphStore(root)
    first = (store.read(spark, "first_uses").groupBy("graph_name", "identity")
             .agg(F.min(F.struct("arrived_at", "batch_id", "record_id"))["record_id"].alias("record_id")))
    new = first.groupBy("record_id").agg(F.count(F.lit(1)).cast("int").alias("_first"))
    own = F.when(F.col("status") == "loaded", len(T.PER_RECORD_SLOTS)).otherwise(0)
    created = own + F.coalesce("_first", F.lit(0))
    return (T.summary_in(spark, store).join(new, "record_id", "left")
            .select("record_id", "status", created.alias("new_vertices"), (F.col("new_vertices") + F.col("reused_vertices") - created).alias("reused_vertices"), "edges"))


# --------------------------------------------------------------------------------------------
# The stored feed, streamed


def _ingested(spark: SparkSession, root: str, job: str) -> str:
    folder = job_dir(spark, job)
    stream = replay_feed(read_table(spark, root, "transfers"), read_table(spark, root, "batches"), f"{folder}/deliveries")
    start_ingest(stream, read_table(spark, root, "identity_index"), f"{folder}/graph", f"{folder}/checkpoint", run_at="2026-03-01T00:00:00+00:00").awaitTermination()
    return f"{folder}/graph"


def transfer_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the transfer feed as a stream, until all of it has arrived."""
    return read_ingest_summary(spark, _ingested(spark, root, "transfer_stream_ingest"))


def transfer_stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """What each micro-batch of that load took in, rejected and wrote."""
    return read_epoch_metrics(spark, _ingested(spark, root, "transfer_stream_metrics"))


def transfer_stream_dump(spark: SparkSession, root: str) -> DataFrame:
    """Write each good record's subgraph document as the feed streams in; one summary row per document."""
    folder = job_dir(spark, "transfer_stream_dump")
    stream = replay_feed(read_table(spark, root, "transfers"), read_table(spark, root, "batches"), f"{folder}/deliveries")
    start_subgraph_dump(stream, f"{folder}/documents", f"{folder}/checkpoint").awaitTermination()
    paid = F.filter("newVertices", lambda v: v["slot"] == "transaction")[0]["properties"]
    return read_documents(spark, f"{folder}/documents").select(
        "record_id", F.size("newVertices").alias("new_vertices"), F.size("edges").alias("edges"),
        paid["SenderService"].alias("transaction_service"), paid["AmountSent"].cast("double").alias("amount"))


TRANSFER_STREAM_DUMP_SQL = """
WITH one AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)
SELECT record_id, 10 AS new_vertices, 17 AS edges,
       CASE WHEN coalesce(SenderService, '') = '' THEN 'FakeMoneyService' ELSE SenderService END AS transaction_service,
       AmountSent AS amount
FROM one WHERE """ + " AND ".join(f"coalesce({c}, '') <> ''" for c in T.MAPPED_TEXT) + " AND AmountSent IS NOT NULL"

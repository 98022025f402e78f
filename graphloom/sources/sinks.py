"""Writing a graph: typed vertices per label, edges, the identity index, rejects, receipts, dumps.

A store is a folder of tables. A load writes under its ``epoch`` (one per batch load or streaming
micro-batch) and its own ``attempt``, and counts only once :meth:`GraphStore.commit` has noted that
attempt. A retried or repeated load therefore replaces the earlier attempt as a whole, whatever
partitions either wrote, a load that failed halfway is never read, and nothing is ever deleted.

::

    <root>/vertices/label=<label>/epoch=<n>/attempt=<a>/graph_name=<g>/    one typed table per label
    <root>/edges/epoch=<n>/attempt=<a>/graph_name=<g>/
    <root>/identity_index/epoch=<n>/attempt=<a>/graph_name=<g>/
    <root>/<any other table>/epoch=<n>/attempt=<a>/                        receipts are JSON lines, gzipped
    <root>/commits/                                                        one row per finished attempt
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from graphloom.session import shuffles_freed

#: Columns that every vertex has; the properties follow in one struct per label, named after it.
VERTEX_COLUMNS = ["vertex_id", "label", "graph_name", "identity", "record_id", "slot", "pos", "batch_id", "created_at"]
EDGE_COLUMNS = ["edge_id", "src_id", "dst_id", "label", "graph_name", "properties", "record_id", "batch_id"]
INDEX_COLUMNS = ["identity", "vertex_id", "graph_name", "batch_id"]
#: Read with these types, since names in partition folders may look like numbers.
_LOAD = "epoch long, attempt string"
STORED_TYPES = {
    "vertices": f"vertex_id {{0}}, identity string, record_id long, slot string, pos int, batch_id long, created_at timestamp, label string, {_LOAD}, graph_name string",
    "edges": f"edge_id {{0}}, src_id {{0}}, dst_id {{0}}, label string, properties map<string,string>, record_id long, batch_id long, {_LOAD}, graph_name string",
    "receipts": f"record_id long, identity string, label string, created boolean, vertex_id {{0}}, graph_name string, batch_id long, {_LOAD}",
    "identity_index": f"identity string, vertex_id {{0}}, batch_id long, {_LOAD}, graph_name string",
}
ID_COLUMNS = ("vertex_id", "edge_id", "src_id", "dst_id")
COMPRESSION = {"parquet": "zstd", "json": "gzip"}
COMMITS = "epoch long, attempt string, committed_at double"


@dataclass(frozen=True)
class GraphStore:
    """The tables under ``root``, written by one attempt of load ``epoch``. ``ids`` is the type of vertex and
    edge ids: ``long``, or ``string`` where feeds that number their vertices meet others that hash them."""

    root: str
    epoch: int = 0
    ids: str = "long"
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex)

    def _write(self, df: DataFrame, table: str, before: tuple[str, ...] = (), after: tuple[str, ...] = (), fmt: str = "parquet") -> None:
        df = df.withColumns({c: F.col(c).cast(self.ids) for c in ID_COLUMNS if c in df.columns}
                            | {"epoch": F.lit(self.epoch).cast("long"), "attempt": F.lit(self.attempt)})
        with shuffles_freed(df.sparkSession):
            (df.write.mode("append").partitionBy(*before, "epoch", "attempt", *after)
             .option("compression", COMPRESSION[fmt]).format(fmt).save(f"{self.root}/{table}"))

    def write_vertices(self, vertices: DataFrame) -> None:
        """Insert vertices, each label into a table of its own, in one pass."""
        typed = [c for c in vertices.columns if c not in VERTEX_COLUMNS]
        self._write(vertices.select(*VERTEX_COLUMNS, *typed), "vertices", before=("label",), after=("graph_name",))

    def write_edges(self, edges: DataFrame) -> None:
        """Insert edges; parallel edges and self-loops are kept."""
        self._write(edges.select(*EDGE_COLUMNS), "edges", after=("graph_name",))

    def update_identity_index(self, entries: DataFrame) -> None:
        """Record identity -> id for newly created shared vertices."""
        self._write(entries.select(*INDEX_COLUMNS), "identity_index", after=("graph_name",))

    def write_table(self, df: DataFrame, name: str, fmt: str = "parquet") -> None:
        """Any other table: rejects in their source schema with reasons, receipts, summaries."""
        self._write(df, name, fmt=fmt)

    def commit(self, spark: SparkSession) -> None:
        """From now on this attempt is what its epoch holds."""
        row = [(self.epoch, self.attempt, time.time())]
        spark.createDataFrame(row, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def read(self, spark: SparkSession, table: str, before: int | None = None, fmt: str = "parquet") -> DataFrame | None:
        """What committed loads (of epochs below ``before``) wrote, or None if there is nothing yet."""
        commits = _load(spark, f"{self.root}/commits", COMMITS)
        if commits is None or (before is not None and commits.where(F.col("epoch") < before).isEmpty()):
            return None
        valid = commits.groupBy("epoch").agg(F.max_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
        df = _load(spark, f"{self.root}/{table}", STORED_TYPES[table].format(self.ids) if table in STORED_TYPES else None, fmt)
        if df is None:
            return None
        valid = valid if before is None else valid.where(F.col("epoch") < before)
        return df.join(valid, ["epoch", "attempt"], "left_semi").drop("attempt")

    def read_label(self, spark: SparkSession, label: str) -> DataFrame | None:
        """The vertices of one label with their properties as typed columns."""
        loads = self.read(spark, f"vertices/label={label}")
        if loads is None:
            return None
        common = [c for c in VERTEX_COLUMNS if c in loads.columns]
        return loads.select(*common, *([f"{label}.*"] if label in loads.columns else []))


def _load(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame | None:
    """A table, or None when it was never written."""
    try:
        reader = spark.read.format(fmt)
        if not schema:  # names in partition folders stay text
            found = reader.load(path).schema
            schema = StructType([StructField(f.name, StringType() if f.name in ("attempt", "graph_name") else f.dataType) for f in found])
        return reader.schema(schema).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def with_counts(rows: DataFrame, by: str, sums: list[str]) -> DataFrame:
    """The rows of a table about to be written, and after them, from each writing task, one row per value of
    ``by`` with ``counted`` (its rows) and the ``sums`` of the columns named.

    The counts so come from the very pass that writes the rows and are committed with them. ``counted`` is
    null for the rows themselves; :func:`counts_of` adds up the rest."""


    def tee(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, schema = [], None
        for batch in batches:
            schema = batch.schema
            totals.append(pa.Table.from_batches([batch]).group_by(by).aggregate([([], "count_all"), *((c, "sum") for c in sums)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.nulls(len(batch), pa.int64())], [*schema.names, "counted"])
        if totals:
            groups = pa.concat_tables(totals).group_by(by).aggregate([("count_all", "sum"), *((f"{c}_sum", "sum") for c in sums)]).combine_chunks()
            known = {by: groups[by]} | {c: groups[f"{c}_sum_sum"] for c in sums}
            columns = [known[f.name].cast(f.type) if f.name in known else pa.nulls(len(groups), f.type) for f in schema]
            yield from pa.table([*columns, groups["count_all_sum"].cast(pa.int64())], names=[*schema.names, "counted"]).to_batches()

    return rows.mapInArrow(tee, f"{_ddl(rows)}, counted long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def counts_of(written: DataFrame, by: str, sums: list[str], counted: str = "records") -> DataFrame:
    """Per value of ``by``, the counts that the writing tasks left; the rows themselves are not counted again."""
    return (written.where("counted is not null").groupBy(by)
            .agg(F.sum("counted").alias(counted), *[F.sum(c).cast("long").alias(c) for c in sums]))


def dump_subgraphs(documents: DataFrame, path: str) -> None:
    """One JSON subgraph document per line, gzipped, into a new folder."""
    with shuffles_freed(documents.sparkSession):
        documents.write.json(path, compression=COMPRESSION["json"])

"""Reading record feeds and giving records their batch context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from graphloom.session import stored

BATCH_COLUMNS = ["graph_name", "transition_name", "arrived_at", "attributes"]
#: What a load needs to know of a batch; free attributes would travel along with every record.
LOAD_COLUMNS = BATCH_COLUMNS[:3]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_records(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None,
                 **options: str) -> DataFrame:
    """Records under the mapping's source schema. JSON arrays need ``multiLine='true'``."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def earliest_first(arrived_at: str = "arrived_at", batch_id: str = "batch_id") -> Column:
    """Batch arrival order: by arrival time, then batch id; an unknown batch comes last."""
    return F.struct(F.col(arrived_at).isNull(), F.col(arrived_at), F.col(batch_id))


def distinct_records(records: DataFrame, key: str = "record_id", order: str = "batch_id") -> DataFrame:
    """One row per record when copies share ``key``: the copy with the smallest ``order``.

    One aggregation keyed on the record; it combines copies map-side, so a repeated record
    costs no more shuffle than a single one. Each column is aggregated on its own, so columns that the
    caller does not use are never read. Copies with the same ``order`` must be equal."""
    return records.groupBy(key).agg(*[F.min_by(c, order).alias(c) for c in records.columns if c != key])


def with_delivery(records: DataFrame, batches: DataFrame, context: list[str] = BATCH_COLUMNS) -> DataFrame:
    """Each row with its batch's ``context`` (graph name, mapping name, arrival time and attributes), null for unknown
    batches.

    The batch table is joined by key; adaptive execution broadcasts it only when its measured size
    is under the broadcast threshold and keeps a shuffle join beyond."""
    return records.join(batches.select("batch_id", *context), "batch_id", "left")


def first_delivery(delivered: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per record, from its earliest batch (arrival time, then batch id). Any known batch comes before
    unknown ones."""
    cols = [c for c in delivered.columns if c != key]
    return (delivered.groupBy(key).agg(F.min_by(F.struct(*cols), earliest_first()).alias("_r"))
            .select(key, "_r.*"))


def owned_records(records: DataFrame, batches: DataFrame, key: str = "record_id", context: list[str] = BATCH_COLUMNS) -> DataFrame:
    """One row per record, in its earliest batch, with that batch's ``context``, arrival time included."""
    return first_delivery(with_delivery(records, batches, context), key)


def owned_records_in_place(records: DataFrame, batches: DataFrame, key: str = "record_id", context: list[str] = BATCH_COLUMNS) -> DataFrame:
    """The rows of :func:`owned_records` from a table of files, where most records are delivered once.

    Only the keys are shuffled to find records with several deliveries, and then only those records; all others stay
    in the task that reads them. A table of fewer files than cores is shuffled whole, which also spreads the work on it."""
    if len(records.inputFiles()) < records.sparkSession.sparkContext.defaultParallelism:
        return owned_records(records, batches, key, context)
    several = stored(records.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col(key).alias("_key")), "repeated_records")
    same = F.col(key).eqNullSafe(F.col("_key"))
    repeated = owned_records(records.join(several, same, "left_semi"), batches, key, context)
    return with_delivery(records.join(several, same, "left_anti"), batches, context).select(*repeated.columns).unionByName(repeated)


def with_batch_context(records: DataFrame, batches: DataFrame, key: str = "record_id") -> DataFrame:
    """Every distinct (record, batch) with the batch's graph name, mapping name and attributes
    unchanged, and the record's position within its batch (rank of its key, from 0). The rank is
    computed across partitions, so one very large batch is not sorted by a single task."""
    from graphloom.operators.identity import rank_within

    pairs = rank_within(records.select(key, "batch_id").distinct(), "batch_id", key, "position")
    ctx = batches.select("batch_id", "graph_name", "transition_name", "attributes")
    return (pairs.join(ctx, "batch_id", "left")
            .select(key, "batch_id", "graph_name", "transition_name", "attributes", "position"))


def blank(col: Column) -> Column:
    """Null or the empty string (blank-only text is not blank here)."""
    return col.isNull() | (col == F.lit(""))


def batch_reasons(mapping_name: str, graph: str = "graph_name", transition: str = "transition_name") -> Column:
    """Batch-level failures of a record: ``no_mapping`` when the batch does not name this mapping,
    ``no_graph`` when it names no graph."""
    no_mapping, no_graph = blank(F.col(transition)) | (F.col(transition) != F.lit(mapping_name)), blank(F.col(graph))
    none = F.array().cast("array<string>")
    return F.concat(F.when(no_mapping, F.array(F.lit("no_mapping"))).otherwise(none), F.when(no_graph, F.array(F.lit("no_graph"))).otherwise(none))

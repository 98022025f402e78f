"""Running totals over a table in a total order, without a task that sees all of it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from graphloom.llm.tables import stored


def running_totals(rows: DataFrame, order: list[str | Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the whole-number column ``amount`` over all rows earlier in ``order``.

    The rows are range-partitioned and sorted, each task adds up its own, and the totals of the earlier
    partitions (one row per partition) are added after that. Rows that tie may come in any order, so let
    ``order`` tell apart all rows that differ.
    """
    at = rows.columns.index(amount)
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            amounts = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            upto = total + np.cumsum(amounts)
            total = int(upto[-1]) if len(upto) else total
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(upto), part, np.int32)), pa.array(upto - amounts)], [*batch.schema.names, "_part", name])

    schema = StructType([*rows.schema.fields, StructField("_part", IntegerType()), StructField(name, LongType())])
    summed = stored(ordered.mapInArrow(add_up, schema), "running_totals")
    parts = summed.groupBy("_part").agg(F.max(F.col(name) + F.col(amount)).alias("_total"))
    earlier = F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    return summed.join(F.broadcast(parts), "_part").withColumn(name, F.col(name) + F.col("_earlier")).drop("_part", "_earlier")

"""Session settings and where a job keeps its outputs.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``; that is also
where lineage is cut, with :func:`stored` where many rows are kept. The setting is read from the
session and never overridden here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def builder(app: str = "graphloom", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs rely on: adaptive execution (runtime join
    strategy and skew splitting), UTC session time and dynamic partition overwrite."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b


def work_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``. Jobs refuse to run without one."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs write their outputs under it")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's outputs under :func:`work_dir`. Give ``run`` to reuse a folder
    (reruns then overwrite the same partitions); otherwise a fresh one is made."""
    return f"{work_dir(spark)}/graphloom/{job}/{run or uuid.uuid4().hex}"


#: Makes Spark remove a query's shuffle files when the query ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """What queries run inside have shuffled is freed as soon as each ends."""
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write a step's result to the shared checkpoint folder and go on from there, so that a lost
    executor costs one step at most and the step is not run again by later reads. What the step shuffled
    is freed once its result is written.

    The rows are kept as compressed columns, a fraction of what ``DataFrame.checkpoint()`` takes. They can't
    hold records without fields; checkpoint rows that have some."""
    spark, path = df.sparkSession, job_dir(df.sparkSession, step)
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

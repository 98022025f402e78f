"""Declared payments: text properties of an edge, read strictly by the edge's schema.

Casts are lenient: ``5000d``, `` 12 `` and ``2026-3-1`` all pass. Here a value counts only in its exact written form,
and whatever else arrives becomes a reason on its edge, never a failure of the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import job_dir
from graphloom.sources.feeds import blank, distinct_records, read_table

PURPOSES = ["HOME", "WORK", "VACATION"]


def strict_number(text: Column) -> Column:
    """A number written as digits with an optional minus and decimal part; null for any other text."""
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def strict_int(text: Column) -> Column:
    """A whole number of 32 bits written as digits with an optional minus; null for any other text."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def strict_time(text: Column) -> Column:
    """An existing UTC time written ``yyyy-MM-dd HH:mm:ss``; null for any other text."""
    written = text.rlike(r"\A[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}\z")
    return F.when(written, F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))


#: Per property, in the order of reasons: how its text is read, and whether it may be missing.
PROPERTIES = {"amount": (strict_number, False), "paid_at": (strict_time, False), "created_at": (strict_time, True), "days_at": (strict_int, False),
              "purpose": (lambda text: F.when(text.isin(*PURPOSES), text), False)}


def edge_property_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write valid payment edges with typed properties, and the others as they came with their reasons. One row per
    edge: whether it is valid, the reasons, and every property that could be read."""
    folder = job_dir(spark, "edge_property_validation")
    edges = distinct_records(read_table(spark, root, "declared_payments"), "declaration_id", order="payer")
    typed, reasons = {}, []
    for name, (read, optional) in PROPERTIES.items():
        text = F.col(name)
        typed[name] = F.when(~blank(text), read(text))
        wrong = F.when(~blank(text) & typed[name].isNull(), F.lit(f"{name}:{'enum' if name == 'purpose' else 'type'}"))
        reasons.append(wrong if optional else F.when(blank(text), F.lit(f"{name}:missing")).otherwise(wrong))
    checked = edges.select("*", F.array_compact(F.array(*reasons)).alias("reasons"), F.struct(*[c.alias(n) for n, c in typed.items()]).alias("typed")).checkpoint()
    valid = F.size("reasons") == 0
    checked.where(valid).select("declaration_id", "payer", "payee", "typed.*").write.parquet(f"{folder}/edges")
    checked.where(~valid).drop("typed").write.parquet(f"{folder}/set_aside")
    return checked.select("declaration_id", valid.alias("valid"), "reasons", "typed.*")


def _time_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}(-[0-9]{{2}}){{2}} [0-9]{{2}}(:[0-9]{{2}}){{2}}') THEN TRY_CAST({column} || '+00' AS TIMESTAMPTZ) END"


EDGE_PROPERTY_VALIDATION_SQL = f"""
WITH one AS (SELECT * FROM declared_payments QUALIFY row_number() OVER (PARTITION BY declaration_id) = 1),
t AS (SELECT declaration_id, one.amount AS a, one.paid_at AS p, one.created_at AS c, one.days_at AS d, one.purpose AS u,
  CASE WHEN regexp_full_match(one.amount, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(one.amount AS DOUBLE) END AS amount,
  {_time_sql("one.paid_at")} AS paid_at, {_time_sql("one.created_at")} AS created_at,
  CASE WHEN regexp_full_match(one.days_at, '-?[0-9]+') THEN TRY_CAST(one.days_at AS INT) END AS days_at,
  CASE WHEN one.purpose IN ('HOME', 'WORK', 'VACATION') THEN one.purpose END AS purpose FROM one),
r AS (SELECT *, list_filter([
  CASE WHEN coalesce(a, '') = '' THEN 'amount:missing' WHEN amount IS NULL THEN 'amount:type' END,
  CASE WHEN coalesce(p, '') = '' THEN 'paid_at:missing' WHEN paid_at IS NULL THEN 'paid_at:type' END,
  CASE WHEN coalesce(c, '') <> '' AND created_at IS NULL THEN 'created_at:type' END,
  CASE WHEN coalesce(d, '') = '' THEN 'days_at:missing' WHEN days_at IS NULL THEN 'days_at:type' END,
  CASE WHEN coalesce(u, '') = '' THEN 'purpose:missing' WHEN purpose IS NULL THEN 'purpose:enum' END], lambda x: x IS NOT NULL) AS reasons FROM t)
SELECT declaration_id, len(reasons) = 0 AS valid, reasons, amount, paid_at, created_at, days_at, purpose FROM r
"""

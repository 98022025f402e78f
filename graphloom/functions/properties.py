"""Column functions that fill and convert element properties.

Per property the order is: evaluate the source, treat the empty string as missing, apply the
rule's default, wrap a scalar bound for an array field, convert to the target type. Every function
returns a Column, so the work stays inside Spark's generated code.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def empty_as_null(col: Column, dtype: DataType | None = None) -> Column:
    """The empty string counts as missing. Blank-only text is kept."""
    if dtype is None or isinstance(dtype, StringType):
        return F.when(col != F.lit(""), col)
    return col


def coerce(col: Column, src: DataType | None, dst: DataType | None) -> Column:
    """Convert ``col`` to ``dst`` without ever failing the job: a failed conversion gives null.

    Numbers bound to a timestamp are epoch milliseconds, as in record schemas with
    ``timestamp-millis`` fields. Text bound to a timestamp is parsed.
    """
    if dst is None or src == dst:
        return col
    if isinstance(dst, ArrayType) and not isinstance(src, ArrayType):
        return wrap_as_array(coerce(col, src, dst.elementType))
    if isinstance(dst, (TimestampType, TimestampNTZType)):
        if isinstance(src, NumericType):
            return F.timestamp_millis(col.cast("long")).cast(dst)
        if isinstance(src, StringType):
            return F.try_to_timestamp(col).cast(dst)
    if isinstance(dst, DateType) and isinstance(src, StringType):
        return F.try_to_date(col)
    return col.try_cast(dst)


def default_if_empty(col: Column, default: Any, dtype: DataType | None = None) -> Column:
    """Use ``default`` when the value is missing, null or the empty string."""
    if default is None:
        return empty_as_null(col, dtype)
    fallback = default if isinstance(default, Column) else F.lit(default)
    if dtype is not None and not isinstance(dtype, StringType):
        fallback = fallback.try_cast(dtype)
    return F.coalesce(empty_as_null(col, dtype), fallback)


def default_from_attributes(attributes: Column, key: str, fallback: Any = None) -> Column:
    """A default read from the batch's attributes: the value under ``key`` when present and
    non-empty, else ``fallback``. The record itself is not consulted."""
    value = empty_as_null(F.try_element_at(attributes, F.lit(key)))
    return value if fallback is None else F.coalesce(value, F.lit(fallback))


def wrap_as_array(col: Column) -> Column:
    """A scalar bound for an array field becomes a one-element array; null stays null."""
    return F.when(col.isNotNull(), F.array(col))


def concat_property(*cols: Column, sep: str = " ") -> Column:
    """Join parts with ``sep``, null parts read as empty."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])


def join_present(*cols: Column, sep: str = " ") -> Column:
    """Join the parts that are neither null nor empty with ``sep``."""
    return F.concat_ws(sep, *[empty_as_null(c) for c in cols])


def trim_property(col: Column) -> Column:
    """Remove leading and trailing white space; a blank result is then empty."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_timestamp(col: Column) -> Column:
    """Cut a timestamp to whole milliseconds, toward earlier time."""
    return F.date_trunc("millisecond", col)


def dropped_micros(col: Column) -> Column:
    """The microseconds that :func:`normalize_timestamp` removes, 0 to 999."""
    return F.pmod(F.unix_micros(col.cast("timestamp")), F.lit(1000)).cast("int")


def computed_property(expr: str | Column) -> Column:
    """Any user expression over the record or its batch attributes, in Spark SQL or as a Column."""
    return F.expr(expr) if isinstance(expr, str) else expr

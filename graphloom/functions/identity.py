"""Content identity of graph elements.

Two modes:

* ``plain``: lower-case SHA-1 hex of the UTF-8 text ``name:value;`` concatenated over the assigned
  fields sorted by name, a null value written as ``null``. This is the form existing identity
  indexes hold, so it is what lookups against them must use. It carries no label and no escaping.
* ``scoped``: SHA-256 of the JSON of the label and the sorted fields. Unambiguous, and different
  labels never meet; use it for graphs that do not have to match a plain index.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def identity_text(fields: Mapping[str, Column]) -> Column:
    """The text ``name:value;`` over ``fields`` sorted by name; null values print as ``null``."""
    parts: list[Column] = []
    for name in sorted(fields):
        parts += [F.lit(f"{name}:"), F.coalesce(fields[name].cast("string"), F.lit("null")), F.lit(";")]
    return F.concat(*parts) if parts else F.lit("")


def plain_identity(fields: Mapping[str, Column]) -> Column:
    """SHA-1 hex of :func:`identity_text`; equal content gives equal identity, whatever the label."""
    return F.sha1(F.encode(identity_text(fields), "UTF-8"))


def scoped_identity(label: str, fields: Mapping[str, Column]) -> Column:
    """SHA-256 hex over the label and the fields, serialised as JSON with sorted keys."""
    body = F.struct(*[fields[name].alias(name) for name in sorted(fields)])
    return F.sha2(F.to_json(F.struct(F.lit(label).alias("label"), body.alias("fields"))), 256)


def content_hash(fields: Mapping[str, Column], mode: str = "plain", label: str | None = None) -> Column:
    if mode == "plain":
        return plain_identity(fields)
    if mode == "scoped":
        if label is None:
            raise ValueError("scoped identity needs the label")
        return scoped_identity(label, fields)
    raise ValueError(f"unknown identity mode {mode!r}")


def hash_excluding(fields: Mapping[str, Column], excluded: set[str], mode: str = "plain", label: str | None = None) -> Column:
    """Identity over ``fields`` minus the volatile ones in ``excluded``; those stay on the element."""
    return content_hash({k: v for k, v in fields.items() if k not in excluded}, mode, label)

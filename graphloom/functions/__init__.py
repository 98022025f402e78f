"""Column functions: property defaults and conversions, content identity, stable ids, paths."""

from graphloom.functions.identity import content_hash, hash_excluding, identity_text, plain_identity, scoped_identity
from graphloom.functions.ids import element_id, ingest_time_property, random_uuid, run_instant, stable_key, stable_uuid
from graphloom.functions.paths import count_matches, first_match, path_parts, select_path
from graphloom.functions.properties import (
    coerce,
    computed_property,
    concat_property,
    default_from_attributes,
    default_if_empty,
    dropped_micros,
    empty_as_null,
    join_present,
    normalize_timestamp,
    trim_property,
    wrap_as_array,
)

__all__ = [
    "coerce", "computed_property", "concat_property", "content_hash", "count_matches",
    "default_from_attributes", "default_if_empty", "dropped_micros", "element_id", "empty_as_null",
    "first_match", "hash_excluding", "identity_text", "ingest_time_property", "join_present",
    "normalize_timestamp", "path_parts", "plain_identity", "random_uuid", "run_instant",
    "scoped_identity", "select_path", "stable_key", "stable_uuid", "trim_property", "wrap_as_array",
]

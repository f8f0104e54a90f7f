"""Embed Python lists and mappings in a query plan as literals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, when
from pyspark.sql.types import ArrayType, DataType

from dealtrail.functions import ColumnOrName, as_column

# JSON options that preserve microsecond precision in timestamps.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def constant_array(json_values: Sequence[str], element_type: DataType) -> Column:
    """Build an array from a single JSON literal, avoiding one JVM call per element."""
    return from_json(
        lit(f"[{','.join(json_values)}]"),
        ArrayType(element_type),
        LOSSLESS_JSON_OPTIONS,
    )


def map_lookup(lookup_key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small, static mapping, returning null if there is no match."""
    lookup_key = as_column(lookup_key)
    return coalesce(*(when(lookup_key == key, value) for key, value in mapping.items()))

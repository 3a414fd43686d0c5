"""Embed bounded-size lists and dictionaries in a query plan as literals."""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at


def constant(value: list | dict, data_type: str) -> Column:
    """Return ``value`` as one literal. ``lit`` would call the JVM once for every item."""
    return from_json(lit(json.dumps(value)), data_type)


def look_up(entries: Mapping[str, str], key: Column) -> Column:
    """Return the value of ``key`` in ``entries``, or null, in constant time.

    Spark's map lookup is a linear scan, so the entries are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(entries) // 4 + 1)]
    for name, value in entries.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    bucket_id = (crc32(key) % len(buckets)).cast("int")
    return try_element_at(
        get(constant(buckets, "array<map<string,string>>"), bucket_id), key
    )

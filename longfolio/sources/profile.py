"""Profile the fields in raw JSON-lines files before applying a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    element_at,
    explode,
    json_object_keys,
    lit,
    map_values,
    replace,
    reverse,
    substring,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType

from longfolio.operators.joins import join_lookup
from longfolio.sources.codec import with_json_object
from longfolio.workspace import materialize


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines by ``file_name``, top-level field and JSON value type.

    Only lines that are exactly one JSON object are counted; ``file_objects`` is their total per
    file. If an object has duplicate keys, the last value is used.
    """
    schema_counts = materialize(_count_object_schemas(lines))
    file_totals = schema_counts.groupBy("file_name").agg(
        F.sum("n").alias("file_objects")
    )
    index_from_end = array_position(reverse("names"), col("field")).cast("int")
    field_counts = (
        schema_counts.withColumn("field", explode(array_distinct("names")))
        .groupBy(
            "file_name",
            "field",
            element_at("kinds", -index_from_end).alias("json_kind"),
        )
        .agg(F.sum("n").alias("n_lines"))
    )
    return join_lookup(field_counts, file_totals, "file_name", "inner")


def _count_object_schemas(lines: DataFrame) -> DataFrame:
    """Count each file's JSON objects by field names (``names``) and value types (``kinds``)."""
    # When parsed as strings, the number 1 and the string "1" are indistinguishable. Insert a space
    # after every quote so that string values, and only those, start with a space.
    marked_line = replace(col("raw_line"), lit('"'), lit('" '))
    parsed_df = with_json_object(
        lines, "members", marked_line, MapType(StringType(), StringType())
    )
    return (
        parsed_df.filter(col("members").isNotNull())
        .groupBy(
            "file_name",
            json_object_keys("raw_line").alias("names"),
            transform(map_values("members"), _infer_json_type).alias("kinds"),
        )
        .agg(count("*").alias("n"))
    )


def _infer_json_type(marked_value: Column) -> Column:
    first_char = substring(marked_value, 1, 1)
    return (
        when(marked_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )

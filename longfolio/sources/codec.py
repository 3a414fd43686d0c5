"""Parse and serialize JSON lines, preserving malformed lines and undeclared fields.

Parsing stores lines that don't match the schema in the ``BAD_LINE`` column, and the raw text of
undeclared fields in ``OTHER_FIELDS``. Serialization writes both back, so a file-to-file job needs
a single pass and no schema inference.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    format_string,
    from_json,
    get,
    json_object_keys,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from longfolio.functions.binding import bind_once
from longfolio.schema import (
    BAD_LINE,
    HELPER_COLUMNS,
    LINE_ID_FIELD,
    OTHER_FIELDS,
    PAPER_SCHEMA,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

PARSER_LIMIT_ERROR = "beyond the limits of the JSON parser"

# These limits of Spark's JSON parser are not configurable.
_MAX_NAME_LENGTH = 50_000
_MAX_NUMBER_LENGTH = 1_000
_MAX_DEPTH = 998

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches a bracket, a comma, or the text between them. Flat arrays are not split.
_JSON_FRAGMENT_PATTERN = rf'(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}},]++|\[(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}}]++)*+\])++|[\[\]{{}},]'

_SENTINEL_FIELD = "_seal"

# Spark's default formats would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are null or contain only spaces and tabs."""
    return lines.filter(btrim("raw_line", lit(" \t")) != "")


def parse_lines(
    lines: DataFrame, schema: StructType = PAPER_SCHEMA, keep_other_fields: bool = True
) -> DataFrame:
    """Replace ``raw_line`` with the parsed fields of ``schema``, skipping blank lines.

    A valid line is exactly one JSON object whose declared fields are missing, null or of the
    declared type. Only string fields accept other types, which are read as text. A malformed line
    gets null fields and is stored verbatim, with its origin, in ``BAD_LINE``.

    A non-integer ``line_id`` is treated as an undeclared field rather than an error. If ``lines``
    already has a ``line_id`` column, the JSON field is preserved with an extra leading underscore.
    """
    raw_line = col("raw_line")
    fields = col("_fields")
    lenient_fields = [
        StructField(f.name, VariantType()) if f == LINE_ID_FIELD else f for f in schema
    ]
    parsed_df = with_json_object(
        drop_blank_lines(lines), "_fields", raw_line, StructType(lenient_fields)
    )
    field_exprs = {
        f.name: (
            _variant_to_bigint(fields[f.name]) if f == LINE_ID_FIELD else fields[f.name]
        )
        for f in schema
    }
    origin_cols = [name for name in ("line_id", "file_name") if name in lines.columns]
    reason = when(_exceeds_parser_limits(raw_line), PARSER_LIMIT_ERROR).alias("reason")
    helper_exprs = {
        BAD_LINE: when(fields.isNull(), struct(*origin_cols, raw_line, reason))
    }

    def is_undeclared(name: Column) -> Column:
        is_invalid_line_id = (name == "line_id") & field_exprs.get(
            "line_id", lit(None)
        ).isNull()
        return ~name.isin(schema.names) | is_invalid_line_id

    if keep_other_fields:
        other_fields = when(fields.isNotNull(), _members(raw_line, is_undeclared))
        helper_exprs[OTHER_FIELDS] = (
            _escape_reserved_name(other_fields, "line_id")
            if "line_id" in origin_cols
            else other_fields
        )
    return parsed_df.withColumns(helper_exprs | field_exprs).drop("raw_line", "_fields")


def with_json_object(
    df: DataFrame, output_col: str, text: Column, data_type: StructType | MapType
) -> DataFrame:
    """Add ``text`` parsed as a struct or string map, or null if it isn't exactly one JSON object.

    ``from_json`` ignores trailing content after an object, so the text is parsed in an array
    between two sentinel objects. The sentinels contain the text's hash, which the text itself
    can't contain, so it can't spoof them.
    """
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type]).add(_SENTINEL_FIELD, "string")
        if is_struct
        else data_type
    )
    envelope_schema = (
        StructType().add("objects", ArrayType(element_type)).add("error", "string")
    )
    sentinel = format_string(f'{{"{_SENTINEL_FIELD}":"%s"}}', _SENTINEL_FIELD)
    envelope_json = concat(
        lit('{"objects":['), concat_ws(",", sentinel, text, sentinel), lit("]}")
    )
    envelope = from_json(
        envelope_json,
        envelope_schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )
    # The explode blocks predicate pushdown, so downstream filters can't cause repeated parsing.
    hashed_df = df.withColumn(_SENTINEL_FIELD, xxhash64(text).cast("string"))
    parsed_df = hashed_df.withColumn(output_col, explode(array(envelope)))
    first, payload, last = (get(f"{output_col}.objects", index) for index in range(3))
    sentinels_match = (first[_SENTINEL_FIELD] == col(_SENTINEL_FIELD)) & (
        last[_SENTINEL_FIELD] == col(_SENTINEL_FIELD)
    )
    is_valid = sentinels_match & col(f"{output_col}.error").isNull()
    return parsed_df.withColumn(output_col, when(is_valid, payload)).drop(
        _SENTINEL_FIELD
    )


def require_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Fail the job on any malformed line. Use for upstream stage outputs, which must be valid."""
    error = raise_error(concat(lit("bad JSON line: "), to_json(BAD_LINE)))
    return parsed_df.filter(when(col(BAD_LINE).isNull(), True).otherwise(error)).drop(
        BAD_LINE
    )


def encode_lines(df: DataFrame, *routing_cols: str) -> DataFrame:
    """Return ``routing_cols`` plus the remaining columns serialized to JSON as ``raw_line``.

    Null fields are omitted. Undeclared fields are appended after the columns, unless a non-null
    column has the same name. A malformed line is serialized as its quarantine record.
    """
    data_cols = [
        name for name in df.columns if name not in (*routing_cols, *HELPER_COLUMNS)
    ]
    field_exprs = {name: col(f"`{name}`") for name in data_cols}
    row_json = to_json(struct(*field_exprs.values()), _TIMESTAMP_OPTIONS)
    json_exprs = {"raw_line": row_json}
    line = col("raw_line")
    if OTHER_FIELDS in df.columns:
        non_null_names = array_compact(
            array(*(when(c.isNotNull(), n) for n, c in field_exprs.items()))
        )
        other_fields = F.filter(
            OTHER_FIELDS, lambda field: ~array_contains(non_null_names, field["name"])
        )
        json_exprs[OTHER_FIELDS] = concat_ws(",", other_fields["text"])
        line = _append_members(line, col(OTHER_FIELDS))
    if BAD_LINE in df.columns:
        line = coalesce(to_json(BAD_LINE), line)
    return df.withColumns(json_exprs).select(*routing_cols, line.alias("raw_line"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_lines`, but keep a ``raw_line`` column for pass-through jobs to write.

    ``raw_line`` holds the original line, or its quarantine record if it is malformed. If ``lines``
    has a ``line_id`` column, ``line_id`` and ``file_name`` are prepended in a new ``_origin``
    field. On a name collision, the new field gets extra leading underscores.
    """
    parsed_df = parse_lines(
        lines.withColumn("_text", col("raw_line")), keep_other_fields=False
    )
    line = _to_single_line(col("_text"))
    if "line_id" in lines.columns:
        conflicting_keys = F.filter(
            json_object_keys("_text"), lambda key: key.rlike(r"\A_+origin\z")
        )
        origin_key = concat(
            lit("_"), coalesce(array_min(conflicting_keys), lit("origin"))
        )
        origin_prefix = format_string(
            '{"%s":%s', origin_key, to_json(struct("line_id", "file_name"))
        )
        separator = when(col("_text").contains('"'), ",").otherwise("")
        line = concat(origin_prefix, separator, substr(line, lit(2)))
    return parsed_df.withColumn("raw_line", coalesce(to_json(BAD_LINE), line)).drop(
        "_text"
    )


def extract_line_origin(line: Column | str) -> Column:
    """Extract the ``line_id`` and ``file_name`` that :func:`validate_lines` added to a line."""
    origin_json = regexp_extract(
        line, rf'\A\{{"_+origin":(\{{(?:{_JSON_STRING_PATTERN}|[^"}}])*+\}})', 1
    )
    return from_json(origin_json, "line_id bigint, file_name string")


def _to_single_line(json_text: Column) -> Column:
    """Trim well-formed JSON and remove its line breaks, which can only occur between tokens."""
    return btrim(replace(replace(json_text, lit("\n")), lit("\r")), lit(" \t"))


def _variant_to_bigint(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _members(raw_line: Column, name_filter: Callable[[Column], Column]) -> Column:
    """Return ``name`` and raw ``text`` of JSON members matching ``name_filter``; null if none."""

    def track_boundaries(acc: Column, fragment: Column) -> Column:
        depth = acc["depth"] + _nesting_delta(fragment)
        position = acc["place"] + 1
        is_boundary = (acc["depth"] * depth == 0) | ((depth == 1) & (fragment == ","))
        boundaries = when(is_boundary, array_append(acc["cuts"], position)).otherwise(
            acc["cuts"]
        )
        return struct(
            depth.alias("depth"), position.alias("place"), boundaries.alias("cuts")
        )

    def split_members(fragments: Column, names: Column) -> Column:
        def extract_member(boundaries: Column, name: Column, i: Column) -> Column:
            text = array_join(
                F.slice(
                    fragments, boundaries[i] + 1, boundaries[i + 1] - boundaries[i] - 1
                ),
                "",
            )
            return when(name_filter(name), _make_member(name, _to_single_line(text)))

        def finish(acc: Column) -> Column:
            return transform(
                names, lambda name, i: extract_member(acc["cuts"], name, i)
            )

        initial_state = expr(
            "struct(0 AS depth, 0 AS place, CAST(array() AS array<int>) AS cuts)"
        )
        return array_compact(
            aggregate(fragments, initial_state, track_boundaries, finish)
        )

    def extract_matching_members(names: Column) -> Column:
        fragments = regexp_extract_all(
            _to_single_line(raw_line), lit(_JSON_FRAGMENT_PATTERN), 0
        )
        return when(
            exists(names, name_filter),
            bind_once(fragments, lambda x: split_members(x, names)),
        )

    return bind_once(json_object_keys(raw_line), extract_matching_members)


def _escape_reserved_name(members: Column, reserved_name: str) -> Column:
    """Prepend an underscore to members named ``reserved_name``, including already escaped ones."""

    def escape_member(member: Column) -> Column:
        name = concat(lit("_"), member["name"])
        escaped = _make_member(name, concat(lit('"_'), substr(member["text"], lit(2))))
        return when(member["name"].rlike(rf"\A_*{reserved_name}\z"), escaped).otherwise(
            member
        )

    return transform(members, escape_member)


def _make_member(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


def _append_members(json_text: Column, members: Column) -> Column:
    """Append ``members``, which may be empty, to a serialized JSON object."""
    separator = when(json_text == "{}", "").otherwise(",")
    merged_json = concat(
        left(json_text, length(json_text) - 1), separator, members, lit("}")
    )
    return when(members == "", json_text).otherwise(merged_json)


def _exceeds_parser_limits(raw_line: Column) -> Column:
    """Check whether a line exceeds the parser's name length, number length or nesting limit."""
    names = regexp_extract_all(
        raw_line, lit(rf"({_JSON_STRING_PATTERN})\s*:|{_JSON_STRING_PATTERN}|\".*"), 1
    )
    without_strings = regexp_replace(raw_line, rf"{_JSON_STRING_PATTERN}|\".*", "")

    def update_depth(depth: Column, bracket: Column) -> Column:
        return when(depth > _MAX_DEPTH, depth).otherwise(
            depth + _nesting_delta(bracket)
        )

    depth = aggregate(
        regexp_extract_all(without_strings, lit(r"[\[\]{}]"), 0), lit(0), update_depth
    )
    has_long_name = exists(names, lambda name: length(name) - 2 > _MAX_NAME_LENGTH)
    return (
        has_long_name
        | without_strings.rlike(rf"[\d.]{{{_MAX_NUMBER_LENGTH + 1}}}")
        | (depth > _MAX_DEPTH)
    )


def _nesting_delta(fragment: Column) -> Column:
    return (
        when(fragment.isin("{", "["), 1).when(fragment.isin("}", "]"), -1).otherwise(0)
    )

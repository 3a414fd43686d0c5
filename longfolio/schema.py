"""Paper schemas and column names shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

SPLITS = ("train", "val", "test")
POOLED_SPLITS = ("val", "test")

_STRING_ARRAY = ArrayType(StringType())

PAPER_SCHEMA = StructType(
    [
        StructField("article_id", StringType()),
        StructField("article_text", _STRING_ARRAY),
        StructField("abstract_text", _STRING_ARRAY),
        StructField("section_names", _STRING_ARRAY),
        StructField("sections", ArrayType(_STRING_ARRAY)),
        StructField("labels", StringType()),
    ]
)

# Article ids are non-unique and nullable, so rows are identified by their source line.
LINE_ID_FIELD = StructField("line_id", LongType())

# Body token counts: tokenizer -> column name, and column name -> serialized field name.
COUNT_COLUMNS = {"led": "led_tokens", "px": "px_tokens"}
COUNT_FIELDS = {"led_tokens": "LEDtextT", "px_tokens": "PXtextT"}

PAPER_LINE_SCHEMA = StructType([LINE_ID_FIELD, *PAPER_SCHEMA])
COUNTED_LINE_SCHEMA = StructType(
    [
        *PAPER_LINE_SCHEMA,
        *(StructField(name, LongType()) for name in COUNT_FIELDS.values()),
    ]
)
FLAT_LINE_SCHEMA = StructType(
    [
        LINE_ID_FIELD,
        StructField("article_id", StringType()),
        StructField("article_text", StringType()),
        StructField("abstract_text", StringType()),
    ]
)

# Helper columns, never serialized as fields: a line's undeclared fields, a malformed line, the hash
# that identifies a line, and a selected paper's position in the output.
OTHER_FIELDS = "_other_fields"
BAD_LINE = "_bad_line"
LINE_KEY = "_line_key"
POSITION = "_position"
HELPER_COLUMNS = (OTHER_FIELDS, BAD_LINE, LINE_KEY, POSITION)

# Output datasets for lines that don't match the schema and for papers without an id.
QUARANTINE = "quarantine"
REJECTED = "rejected"


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name

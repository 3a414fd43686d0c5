"""Helpers to build small document DataFrames. All texts here and in the tests are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  two",
    "ÉCOLE école İstanbul straße",
    "no break spaces\x1cstay\x00inside",
    "\x0bform\x0cfeed\r\n",
    "日本語のテキスト 😀 12345",
    "x" * 5000,
]

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMNS = """id key row count label score size group digest node root rank winner spans kept found
language weights length offset threshold rejected deleted_lines mix_slot document licenses
lang_pred toxic _salt _rows dotted.name""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from texts (ids start at 0) or ``(id, text, lang, source)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [dict(zip(SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        num_partitions
    )


def with_colliding_columns(df):
    """Add a column with the sentinel value "mine" for every name an operator might use."""
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(result, *overwritten):
    """Assert that columns from ``with_colliding_columns`` are unchanged, except ``overwritten``."""
    names = [name for name in COLLIDING_COLUMNS if name not in overwritten]
    assert {row[name] for row in result for name in names} == {"mine"}


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_random_text(
    rng: random.Random,
    num_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sa", "be", "on"),
):
    """Return a string of ``num_words`` random words."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )

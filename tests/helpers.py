"""Helpers to compare results with expected rows and to read job output without Spark."""

import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame

from longfolio.schema import PAPER_SCHEMA


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(sorted((key, _to_comparable(item)) for key, item in value.items()))
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def assert_same_rows(actual, expected):
    """Compare rows as multisets. For a DataFrame, project expected dicts onto its columns."""
    if isinstance(actual, DataFrame):
        columns = actual.columns
        expected = [
            [r[c] for c in columns] if isinstance(r, dict) else r for r in expected
        ]
        actual = actual.collect()
    actual_counts, expected_counts = (
        Counter(map(_to_comparable, rows)) for rows in (actual, expected)
    )
    surplus = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not surplus and not missing
    ), f"surplus: {surplus!r:.1500}\nmissing: {missing!r:.1500}"


def read_output(path) -> list[dict]:
    """Parse a JSON Lines file, or a directory's part files in filename order."""
    path = Path(path)
    files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    *lines, trailing_bytes = b"".join(file.read_bytes() for file in files).split(b"\n")
    assert trailing_bytes == b""
    return [json.loads(line) for line in lines]


def as_written(row: dict, without=()) -> dict:
    """Return a row in its JSON output form: ISO timestamps, no nulls, no ``without`` columns."""
    return {
        name: (
            value.isoformat(timespec="microseconds")
            if isinstance(value, datetime)
            else value
        )
        for name, value in row.items()
        if value is not None and name not in without
    }


def write_lines(path: Path, lines) -> None:
    """Write rows or already serialised strings to a JSON Lines file."""
    texts = (
        line if isinstance(line, str) else json.dumps(as_written(line))
        for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")


def split_valid_and_bad_lines(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split raw line rows into parsed papers and malformed lines, skipping blank lines."""

    def matches_type(value, depth):
        if value is None or depth == 0:
            return value is None or isinstance(value, str)
        return isinstance(value, list) and all(
            matches_type(item, depth - 1) for item in value
        )

    papers, bad_lines = [], []
    for row in rows:
        if not (row["raw_line"] or "").strip(" \t"):
            continue
        try:
            fields = json.loads(row["raw_line"])
        except ValueError:
            fields = None
        depths = zip(PAPER_SCHEMA.names, (0, 1, 1, 1, 2, 0))
        if isinstance(fields, dict) and all(
            matches_type(fields.get(name), depth) for name, depth in depths
        ):
            lineage = {"line_id": row["line_id"], "file_name": row["file_name"]}
            papers.append(dict.fromkeys(PAPER_SCHEMA.names) | fields | lineage)
        else:
            bad_lines.append(row)
    return papers, bad_lines


def assert_exact_split(rows):
    """Assert that each id is in exactly one split and that ids are split 80/10/10."""
    assignments = {(row["article_id"], row["split"]) for row in rows}
    n_ids = len({article_id for article_id, _ in assignments})
    assert len(assignments) == n_ids
    n_train = round(0.8 * n_ids)
    n_val = round((n_ids - n_train) / 2)
    split_sizes = Counter(split for _, split in assignments)
    assert split_sizes == Counter(
        train=n_train, val=n_val, test=n_ids - n_train - n_val
    )


def assert_uncorrelated(first, second):
    """Assert that the rank correlation is within sampling error of zero. Skip small samples."""
    if len(first) > 16:
        correlation = pd.Series(first).rank().corr(pd.Series(second).rank())
        assert abs(correlation) <= 4 / math.sqrt(len(first))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()

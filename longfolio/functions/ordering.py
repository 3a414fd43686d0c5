"""Deterministic paper orderings by length or seeded hash, and exact fractions of a count."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import asc, asc_nulls_last, desc, lit, shiftright, xxhash64

DEFAULT_SEED = 42

LENGTH_COLUMNS = ("led_tokens", "px_tokens", "article_id", "line_id")


def longest_first() -> list[Column]:
    """Order by LED token count, then PX token count, both descending, with ids as tiebreakers."""
    return [
        desc("led_tokens"),
        desc("px_tokens"),
        asc_nulls_last("article_id"),
        asc("line_id"),
    ]


def draw(key: Column | str, seed: int) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on ``key`` and ``seed``.

    Unlike ``rand(seed)``, it is stable across repartitioning and task retries.
    """
    return xxhash64(lit(seed).cast("bigint"), key)


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Scale :func:`draw` to the open interval (0, 1), preserving order."""
    return (shiftright(draw(key, seed), 12) + (2**51 + 0.5)) / 2**52


def fraction_to_count(total: int, fraction: float) -> int:
    """Return ``fraction`` of ``total``, rounded half to even, without floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie between 0 and 1, not {fraction}")
    return round(total * Fraction(str(fraction)))

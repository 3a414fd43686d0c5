"""Dictionaries that map heading keywords to section classes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    concat_ws,
    exists,
    explode,
    lit,
    map_from_entries,
    sha2,
    struct,
    try_element_at,
    xxhash64,
)

from longfolio.functions.constants import constant, look_up
from longfolio.operators.joins import join_lookup
from longfolio.workspace import materialize

# The default heading keywords and their section classes: i introduction, l literature, m methods,
# r results, c conclusion, d limitations.
SECTION_KEYWORDS = {
    "introduction": "i",
    "case": "i",
    "purpose": "i",
    "objective": "i",
    "objectives": "i",
    "aim": "i",
    "summary": "i",
    "background": "i",
    "background/aims": "i",
    "findings": "l",
    "literature": "l",
    "studies": "l",
    "related": "l",
    "methods": "m",
    "method": "m",
    "techniques": "m",
    "methodology": "m",
    "results": "r",
    "result": "r",
    "experiment": "r",
    "experiments": "r",
    "experimental": "r",
    "discussion": "c",
    "conclusion": "c",
    "conclusions": "c",
    "concluding": "c",
    "limitations": "d",
}

# Inlining this many keywords adds about 1 MB to the query plan.
MAX_INLINE_KEYWORDS = 50_000


class KeywordDictionary(ABC):
    """A mapping of lowercase keywords to section classes, with column expressions for lookups.

    Call :meth:`attach` on a DataFrame before using the expressions on it.
    """

    @abstractmethod
    def table(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame of ``keyword`` and ``section_class``."""

    @abstractmethod
    def size(self) -> int:
        """Return the number of keywords."""

    @abstractmethod
    def fingerprint(self) -> tuple:
        """Return a value that changes whenever the entries change."""

    @abstractmethod
    def class_of(self, keyword: Column) -> Column:
        """Return a keyword's class, or null if it is not in the dictionary."""

    def attach(self, df: DataFrame, words: Column) -> DataFrame:
        """Add any helper columns that ``df`` needs to look up ``words``."""
        return df

    def detach(self, df: DataFrame) -> DataFrame:
        """Drop the helper columns added by :meth:`attach`."""
        return df

    def is_keyword(self, word: Column) -> Column:
        """Return whether a lowercase word is in the dictionary."""
        return self.class_of(word).isNotNull()

    def has_keyword(self, words: Column) -> Column:
        """Return whether any of ``words`` is a keyword."""
        return exists(words, self.is_keyword)

    def keywords_in(self, words: Column) -> Column:
        """Return the keywords in ``words``, preserving order and duplicates."""
        return F.filter(words, self.is_keyword)

    def last_keyword(self, words: Column) -> Column:
        """Return a heading's last keyword, which determines its class, or null if it has none."""
        return try_element_at(self.keywords_in(words), lit(-1))

    def heading_class(self, words: Column) -> Column:
        """Return the class of a heading with these words, or null if it has no keyword."""
        return self.class_of(self.last_keyword(words))


class InlineDictionary(KeywordDictionary):
    """A bounded-size dictionary inlined as a query plan constant, so lookups need no shuffle."""

    def __init__(self, entries: Mapping[str, str]):
        self._entries = dict(entries)

    def table(self, spark: SparkSession) -> DataFrame:
        entries = constant(self._entries, "map<string,string>")
        return spark.tvf.explode(entries).toDF("keyword", "section_class")

    def size(self) -> int:
        return len(self._entries)

    def fingerprint(self) -> tuple:
        return tuple(sorted(self._entries.items()))

    def class_of(self, keyword: Column) -> Column:
        return look_up(self._entries, keyword)


class JoinedDictionary(KeywordDictionary):
    """A DataFrame-backed dictionary of any size. Each row is joined to the entries for its words."""

    def __init__(self, table: DataFrame):
        self._table = table

    def table(self, spark: SparkSession) -> DataFrame:
        return self._table

    def size(self) -> int:
        return self._table.count()

    def fingerprint(self) -> tuple:
        return tuple(
            self._table.agg(bit_xor(xxhash64("keyword", "section_class"))).first()
        )

    def class_of(self, keyword: Column) -> Column:
        return try_element_at("_entries", keyword)

    def attach(self, df: DataFrame, words: Column) -> DataFrame:
        keyed_df = df.withColumn("_wording", sha2(concat_ws(" ", words), 256))
        lookup_keys = keyed_df.select(
            "_wording", explode(words).alias("keyword")
        ).distinct()
        matches = (
            join_lookup(lookup_keys, self._table, "keyword", "inner")
            .groupBy("_wording")
            .agg(collect_list(struct("keyword", "section_class")).alias("_entries"))
        )
        joined_df = join_lookup(
            keyed_df, materialize(matches), "_wording", "left"
        ).drop("_wording")
        return joined_df.withColumn("_entries", map_from_entries("_entries"))

    def detach(self, df: DataFrame) -> DataFrame:
        return df.drop("_entries")


def load_dictionary(
    table: DataFrame, max_inline: int = MAX_INLINE_KEYWORDS
) -> KeywordDictionary:
    """Load a dictionary from a table with a unique ``keyword`` and its ``section_class``."""
    table = table.select("keyword", "section_class")
    head = table.limit(max_inline + 1).collect()
    return (
        InlineDictionary(dict(head))
        if len(head) <= max_inline
        else JoinedDictionary(table)
    )


DEFAULT_DICTIONARY = InlineDictionary(SECTION_KEYWORDS)

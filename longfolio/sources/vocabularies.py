"""Load tokenizers from vocabulary tables and pretrained tokenizer files.

Every task needs the full vocabulary, so its size is checked before it is fetched.
"""

import functools
import json
import os
from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from longfolio.functions.tokenizers import (
    BytePairTokenizer,
    JsonTokenizer,
    SentencePieceTokenizer,
    Tokenizer,
    UnigramTokenizer,
)
from longfolio.sources.filesystem import FileSystem, get_parent_dir
from longfolio.sources.tables import read_table

MAX_VOCABULARY_ENTRIES = 1_000_000
MAX_TOKENIZER_FILE_BYTES = 128 * 2**20

# LED adds a start and an end token; Pegasus-X only appends an end token. These counts apply to
# vocabulary formats that don't define their own special tokens.
SPECIAL_TOKENS = {"led": 2, "px": 1}

# Pretrained tokenizer file names, in order of preference.
PRETRAINED_FILE_NAMES = ("tokenizer.json", "spiece.model", "merges.txt")

# The config file in a corpus directory that stores its tokenizer paths.
TOKENIZER_PATHS_FILE = "tokenizer_paths.json"

# The environment variable that sets the default tokenizer directory for jobs.
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def byte_pair_tokenizer(
    merges: DataFrame,
    special_tokens: int = SPECIAL_TOKENS["led"],
    max_entries: int = MAX_VOCABULARY_ENTRIES,
) -> BytePairTokenizer:
    """Build a tokenizer from a table of ``merge_rank``, ``left_bytes`` and ``right_bytes``."""
    ranked_merges = sorted(
        _entries(merges.select("merge_rank", "left_bytes", "right_bytes"), max_entries)
    )
    return BytePairTokenizer(
        tuple((left, right) for _, left, right in ranked_merges), special_tokens
    )


def unigram_tokenizer(
    pieces: DataFrame,
    special_tokens: int = SPECIAL_TOKENS["px"],
    max_entries: int = MAX_VOCABULARY_ENTRIES,
) -> UnigramTokenizer:
    """Build a tokenizer from a table of ``piece`` and ``score``."""
    scored_pieces = sorted(_entries(pieces.select("piece", "score"), max_entries))
    return UnigramTokenizer(tuple(scored_pieces), special_tokens)


def load_tokenizer(
    spark: SparkSession,
    path: str,
    special_tokens: int | None = None,
    max_bytes: int = MAX_TOKENIZER_FILE_BYTES,
    max_entries: int = MAX_VOCABULARY_ENTRIES,
) -> Tokenizer:
    """Load a tokenizer from a pretrained file, a model directory or a Parquet vocabulary.

    Supported files are ``.json``, SentencePiece ``.model``, and ``merges.txt`` with ``vocab.json``.
    Unless ``special_tokens`` is given, a ``.json`` tokenizer adds those it defines, BPE adds two,
    and SentencePiece or unigram adds one. Files over ``max_bytes`` and tables over ``max_entries``
    are rejected.
    """
    fs = FileSystem(spark, path)
    read_bytes = functools.partial(fs.read_bytes, max_bytes=max_bytes)
    if fs.is_folder(path):
        path = next(
            filter(fs.exists, (f"{path}/{name}" for name in PRETRAINED_FILE_NAMES)),
            path,
        )
    if path.endswith(".json"):
        tokenizer = JsonTokenizer.as_published(read_bytes(path))
    elif path.endswith(".model"):
        tokenizer = SentencePieceTokenizer(read_bytes(path), SPECIAL_TOKENS["px"])
    elif path.endswith("merges.txt"):
        vocab = read_bytes(f"{get_parent_dir(path)}/vocab.json")
        tokenizer = JsonTokenizer.from_merges(
            vocab, read_bytes(path), SPECIAL_TOKENS["led"]
        )
    else:
        vocab_df = spark.read.parquet(path)
        build_tokenizer = (
            byte_pair_tokenizer
            if "merge_rank" in vocab_df.columns
            else unigram_tokenizer
        )
        tokenizer = build_tokenizer(vocab_df, max_entries=max_entries)
    if special_tokens is None:
        return tokenizer
    return replace(tokenizer, special_tokens=special_tokens)


def load_tokenizers(
    spark: SparkSession,
    led_path: str,
    px_path: str,
    led_special_tokens: int | None = None,
    px_special_tokens: int | None = None,
    **limits: int,
) -> dict[str, Tokenizer]:
    """Load the LED and Pegasus-X tokenizers for the curation jobs; see :func:`load_tokenizer`."""
    return {
        "led": load_tokenizer(spark, led_path, led_special_tokens, **limits),
        "px": load_tokenizer(spark, px_path, px_special_tokens, **limits),
    }


def default_tokenizer_path(file_name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    base_dir = os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not base_dir:
        raise ValueError(f"pass the tokenizer's path or set {TOKENIZER_DIR_ENV_VAR}")
    # On a cluster, a path without a scheme would resolve against the cluster's file system.
    base_dir = (
        base_dir if urlparse(base_dir).scheme else f"file:{os.path.abspath(base_dir)}"
    )
    return f"{base_dir}/{file_name}"


def write_tokenizer_config(
    spark: SparkSession,
    corpus_dir: str,
    led_path: str,
    px_path: str,
    led_special_tokens: int | None = None,
    px_special_tokens: int | None = None,
) -> None:
    """Write the tokenizer paths and special token overrides to a corpus directory."""
    paths = {"led": led_path, "px": px_path}
    config = {
        name: FileSystem(spark, path).qualified(path) for name, path in paths.items()
    }
    config["special_tokens"] = {"led": led_special_tokens, "px": px_special_tokens}
    FileSystem(spark, corpus_dir).write_text(
        f"{corpus_dir}/{TOKENIZER_PATHS_FILE}", json.dumps(config)
    )


def load_corpus_tokenizers(
    spark: SparkSession, corpus_dir: str, names: Sequence[str] = ("led", "px")
) -> dict[str, Tokenizer]:
    """Load the tokenizers configured for a corpus, falling back to its vocabulary tables."""
    fs = FileSystem(spark, corpus_dir)
    config_path = f"{corpus_dir}/{TOKENIZER_PATHS_FILE}"
    if fs.exists(config_path):
        config = json.loads(fs.read_bytes(config_path))
        overrides = config.get("special_tokens", {})
        return {
            name: load_tokenizer(spark, config[name], overrides.get(name))
            for name in names
        }
    fallback_loaders = {
        "led": lambda: byte_pair_tokenizer(read_table(spark, corpus_dir, "bpe_merges")),
        "px": lambda: unigram_tokenizer(
            read_table(spark, corpus_dir, "unigram_pieces")
        ),
    }
    return {name: fallback_loaders[name]() for name in names}


def _entries(vocab_df: DataFrame, max_entries: int) -> list[tuple]:
    entries = vocab_df.limit(max_entries + 1).toArrow()
    if entries.num_rows > max_entries:
        raise ValueError(f"a vocabulary may have at most {max_entries:,} entries")
    return list(zip(*(column.to_numpy().tolist() for column in entries.columns)))

"""Prepare a corpus of JSON-lines papers from the command line."""

import dataclasses
import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from longfolio.operators.counting import Tokenizers
from longfolio.operators.dictionary import (
    DEFAULT_DICTIONARY,
    KeywordDictionary,
    load_dictionary,
)
from longfolio.plans import stages
from longfolio.plans.compaction import compact_splits
from longfolio.plans.curation import run_curate
from longfolio.plans.loading import load_tables
from longfolio.plans.recipe import Recipe
from longfolio.plans.report import run_report
from longfolio.plans.resumable import STAGES, ResumableCuration
from longfolio.plans.sharding import run_shard
from longfolio.queries import all_queries
from longfolio.session import build_session
from longfolio.sources.sinks import DEFAULT_SHARDS
from longfolio.sources.vocabularies import load_tokenizers
from longfolio.streaming.appending import run_append


def count(spark: SparkSession, args: Namespace) -> str:
    """Union val.txt and test.txt, replace heading punctuation with spaces and count body tokens."""
    tokenizers = _tokenizers(spark, args)
    return stages.run_count(
        spark, args.data_root, tokenizers, args.partitions, args.merge
    )


def select(spark: SparkSession, args: Namespace) -> str:
    """Write the longest eligible counted papers, shuffled, to selectedSamples.txt."""
    dictionary = _dictionary_from_args(spark, args)
    return stages.run_select(
        spark, args.data_root, args.partitions, dictionary, _recipe_from_args(args)
    )


def split(spark: SparkSession, args: Namespace) -> str:
    """Split selectedSamples.txt by article id into train, val and test."""
    return stages.run_split(spark, args.data_root, _recipe_from_args(args), args.merge)


def clean(spark: SparkSession, args: Namespace) -> str:
    """Strip the markup from the headings of train, val and test."""
    return stages.run_clean(spark, args.data_root, args.partitions, args.merge)


def flatten(spark: SparkSession, args: Namespace) -> str:
    """Flatten train, val and test into plain body and abstract strings."""
    return stages.run_flatten(spark, args.data_root, args.output_root, args.strip_tags)


def append(spark: SparkSession, args: Namespace) -> str:
    """Flatten the files added since the last run and append them to their splits."""
    return run_append(spark, args.data_root, args.output)


def report(spark: SparkSession, args: Namespace) -> str:
    """Write the id counts and token statistics of one file."""
    tokenizers = _tokenizers(spark, args)
    columns = args.text_col, args.sum_col
    return run_report(spark, args.data_root, args.file, args.type, tokenizers, *columns)


def curate(spark: SparkSession, args: Namespace) -> str:
    """Run count, select and split without writing intermediate files."""
    settings = (
        _tokenizers(spark, args),
        _dictionary_from_args(spark, args),
        _recipe_from_args(args),
    )
    return run_curate(spark, args.data_root, *settings)


def run(spark: SparkSession, args: Namespace) -> str:
    """Run all stages through flattening and reporting, resuming after the last completed one."""
    output = args.output_root or args.data_root
    settings = (
        _tokenizers(spark, args),
        _dictionary_from_args(spark, args),
        _recipe_from_args(args),
    )
    curation = ResumableCuration.from_files(spark, args.data_root, output, *settings)
    if args.only:
        curation.run_stage(args.only)
    else:
        curation.run()
    return output


def compact(spark: SparkSession, args: Namespace) -> str:
    """Merge each split's part files into one file, ordered by article id."""
    return "\n".join(
        compact_splits(spark, args.data_root, args.output_root or args.data_root)
    )


def shard(spark: SparkSession, args: Namespace) -> str:
    """Shard train, val and test by article id."""
    return run_shard(spark, args.data_root, args.shards)


def load(spark: SparkSession, args: Namespace) -> str:
    """Load train, val and test into the Parquet tables that the built-in jobs read."""
    tables_dir = f"{args.output_root or args.data_root}/tables"
    settings = args.led_tokenizer, args.px_tokenizer, _dictionary_from_args(spark, args)
    load_tables(spark, args.data_root, tables_dir, *settings, *_special_tokens(args))
    return tables_dir


def query(spark: SparkSession, args: Namespace) -> str:
    """Run a built-in job on a directory of Parquet tables and write its result as Parquet."""
    job = all_queries()[args.name]
    writes_files = "output" in inspect.signature(job).parameters
    result = job(
        spark, args.data_root, **({"output": args.output} if writes_files else {})
    )
    path = f"{args.output}/{args.name}.parquet"
    result.write.mode("overwrite").parquet(path)
    return path


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


_TOKENIZER_FILE_HELP = "a model's folder, its tokenizer file or a Parquet vocabulary"
_SPECIAL_TOKENS_HELP = "tokens added to every text (default: as the tokenizer defines)"

OPTIONS = {
    "data_root": dict(required=True, help="folder that holds the input"),
    "output_root": dict(help="folder for the output (default: the data root)"),
    "conf": dict(
        action="append",
        type=_setting,
        default=[],
        help="a Spark setting, as NAME=VALUE",
    ),
    "partitions": dict(
        type=int, default=stages.DEFAULT_PARTITIONS, help="number of tasks"
    ),
    "merge": dict(
        action="store_true", help="write single .txt files instead of folders"
    ),
    "led_tokenizer": dict(required=True, help=_TOKENIZER_FILE_HELP),
    "px_tokenizer": dict(required=True, help=_TOKENIZER_FILE_HELP),
    "led_special_tokens": dict(type=int, help=_SPECIAL_TOKENS_HELP),
    "px_special_tokens": dict(type=int, help=_SPECIAL_TOKENS_HELP),
    "shards": dict(
        type=int, default=DEFAULT_SHARDS, help="number of shards in each split"
    ),
    "keywords": dict(
        help="Parquet table of keyword and section_class (default: built in)"
    ),
    "budget": dict(
        type=int, default=Recipe.budget, help="most tokens a paper may have"
    ),
    "papers": dict(type=int, default=Recipe.papers, help="number of papers to select"),
    "train_share": dict(
        type=float, default=Recipe.train_share, help="share of ids for train"
    ),
    "val_share_of_rest": dict(
        type=float,
        default=Recipe.val_share_of_rest,
        help="share of the other ids for val",
    ),
    "seed": dict(type=int, default=Recipe.seed, help="seed of shuffle and split"),
    "strip_tags": dict(action="store_true", help="delete the <S> and </S> tags"),
    "file": dict(required=True, help="file or folder under the data root"),
    "type": dict(required=True, help="word for the name of the report"),
    "text_col": dict(default="article_text", help="field with the body"),
    "sum_col": dict(default="abstract_text", help="field with the summary"),
    "name": dict(
        required=True, choices=list(all_queries()), metavar="NAME", help="%(choices)s"
    ),
    "output": dict(required=True, help="folder for the result and the job's files"),
    "only": dict(choices=STAGES, help="run just this stage"),
}

_TOKENIZER_OPTIONS = (
    "led_tokenizer",
    "px_tokenizer",
    "led_special_tokens",
    "px_special_tokens",
)
_SELECTION_OPTIONS = ("keywords", "budget", "papers")
_SPLIT_OPTIONS = ("train_share", "val_share_of_rest")

COMMANDS = {
    count: (*_TOKENIZER_OPTIONS, "partitions", "merge"),
    select: (*_SELECTION_OPTIONS, "seed", "partitions"),
    split: (*_SPLIT_OPTIONS, "seed", "merge"),
    clean: ("partitions", "merge"),
    flatten: ("output_root", "strip_tags"),
    append: ("output",),
    report: ("file", "type", "text_col", "sum_col", *_TOKENIZER_OPTIONS),
    curate: (*_TOKENIZER_OPTIONS, *_SELECTION_OPTIONS, *_SPLIT_OPTIONS, "seed"),
    run: (
        "output_root",
        *_TOKENIZER_OPTIONS,
        *_SELECTION_OPTIONS,
        *_SPLIT_OPTIONS,
        "seed",
        "only",
    ),
    compact: ("output_root",),
    shard: ("shards",),
    load: ("output_root", *_TOKENIZER_OPTIONS, "keywords"),
    query: ("name", "output"),
}


def build_parser() -> ArgumentParser:
    """Build the parser. Options may be spelled with hyphens or underscores."""
    parser = ArgumentParser(prog="longfolio", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name in ("data_root", *options, "conf"):
            flags = dict.fromkeys([f"--{name.replace('_', '-')}", f"--{name}"])
            subparser.add_argument(*flags, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its output path."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("longfolio").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(dict(args.conf))
    try:
        print(args.command(spark, args))
    except (OSError, RuntimeError, ValueError) as error:
        raise SystemExit(f"longfolio: error: {error}") from error


def _tokenizers(spark: SparkSession, args: Namespace) -> Tokenizers:
    return load_tokenizers(
        spark, args.led_tokenizer, args.px_tokenizer, *_special_tokens(args)
    )


def _special_tokens(args: Namespace) -> tuple[int | None, int | None]:
    return args.led_special_tokens, args.px_special_tokens


def _dictionary_from_args(spark: SparkSession, args: Namespace) -> KeywordDictionary:
    if not args.keywords:
        return DEFAULT_DICTIONARY
    return load_dictionary(spark.read.parquet(args.keywords))


def _recipe_from_args(args: Namespace) -> Recipe:
    names = (field.name for field in dataclasses.fields(Recipe))
    return Recipe(**{name: getattr(args, name) for name in names if name in args})

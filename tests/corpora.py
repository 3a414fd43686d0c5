"""Helpers to read and write corpus tables, and a small corpus of edge cases.

All papers and malformed JSON lines here are synthetic test data.
"""

import functools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from longfolio.sources.tables import TABLE_SCHEMAS
from tests import brute_force

FIXED_TABLES = ("section_keywords", "bpe_merges", "unigram_pieces")

HOT_ID = "0000.000000"

WORDS = (
    "the of stirity zalli we'll it's @eq12 3.14 . , ... <S> </S> <s> <<S>S> QRV "
    "x² ½ ﬁn e\u0301 \u0301x "
    'λόγος слово 漢字かな 🔭 "quoted" back\\slash ▁ <unk> ¨'
).split()
SEPARATORS = [" "] * 12 + ["", "  ", "   ", "\t", "\n", " \n ", "\r\n"]
SEPARATORS += ["\xa0", "\xa0 ", " \u2028 ", "\x1f", "\0"]
HEADINGS = [
    "Introduction",
    "1. introduction.",
    "[sec1]methods",
    "[sec:level2]*results*",
    "related work",
    "Results and Discussion",
    "results results",
    "background/aims",
    "limitations",
    "acknowledgments",
    "proof of theorem (2)",
    "Proof of  theorem 2",
    "[sec:intro]overview",
    "case-study",
    "[sec:le[sec1]vel2]aim",
    "[s*ec1]",
    "[sec\u0663]aim",
    "met*hods",
    "our\xa0results",
    "x\x1fmethods",
    "a\\b",
    "ÉTUDE",
    "future work",
    "future plans",
    "",
    "*",
    None,
]
EDGE_CASE_IDS = [
    None,
    "",
    " 0704.0010",
    "0704.0010",
    "704.001",
    "DORN1",
    "dorn1",
    "ｒ",
    "\U0001f52d",
]
BAD_LINES = [
    '{"article_id": "cut short',
    "764",
    "null",
    "[]",
    '[{"article_id": "in a list"}]',
    "{'article_id': 'single quotes'}",
    "{article_id: 1}",
    '{"article_id": "a", "article_text": "not a list"}',
    '{"article_id": "a", "sections": ["not nested"]}',
    '{"article_id": "a"}{"article_id": "b"}',
]
BLANK_LINES = [None, "", "  ", "\t"]


class Corpus:
    """A directory of Parquet tables, exposed as Python rows and DuckDB views."""

    def __init__(self, folder: Path):
        self.path = Path(folder)
        self.folder = str(folder)
        self.keywords = {
            r["keyword"]: r["section_class"] for r in self.rows("section_keywords")
        }
        merges = sorted(self.rows("bpe_merges"), key=lambda row: row["merge_rank"])
        self.led = brute_force.make_led_counter(
            (m["left_bytes"], m["right_bytes"]) for m in merges
        )
        pieces = self.rows("unigram_pieces")
        self.px = brute_force.make_px_counter((p["piece"], p["score"]) for p in pieces)
        self.counters = {"led": self.led, "px": self.px}

    def table(self, name: str) -> pa.Table:
        return pq.read_table(self.path / f"{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.register(name, self.table(name))
            return connection.sql(statement).to_arrow_table()

    def count(self, paper: dict) -> dict:
        """Return the paper with body token counts added and heading punctuation replaced."""
        body = brute_force.joined(paper["article_text"])
        counts = {"led_tokens": self.led(body), "px_tokens": self.px(body)}
        return (
            paper
            | counts
            | {
                "section_names": brute_force.replace_punctuation_in_headings(
                    paper["section_names"]
                )
            }
        )

    @functools.cached_property
    def counted(self) -> list[dict]:
        return [self.count(paper) for paper in self.rows("papers")]

    @property
    def pooled(self) -> list[dict]:
        return [
            paper for paper in self.counted if paper["orig_split"] in ("val", "test")
        ]

    @property
    def pooled_lines(self) -> list[dict]:
        lines = self.rows("paper_lines")
        return [line for line in lines if line["file_name"] in ("val.txt", "test.txt")]


def write_corpus(
    folder: Path, template: Corpus, tables: dict[str, list[dict]], files: int = 1
) -> Corpus:
    """Write each table as ``files`` part files, using ``template``'s schemas and vocabularies."""
    for name in TABLE_SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True)
        rows = template.rows(name) if name in FIXED_TABLES else tables.get(name, [])
        for file_index in range(files):
            add_file(folder, template, name, rows[file_index::files])
    return Corpus(folder)


def add_file(folder: Path, template: Corpus, name: str, rows: list[dict]) -> None:
    """Append ``rows`` to a table as a new Parquet part file."""
    table_dir = folder / f"{name}.parquet"
    table = pa.Table.from_pylist(rows, template.table(name).schema)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build skewed edge-case tables in which about a third of the papers share one id."""
    rng = random.Random(7)

    def make_nullable_list(make_item, max_length):
        if rng.random() < 0.08:
            return None
        return [
            None if rng.random() < 0.05 else make_item()
            for _ in range(rng.randint(0, max_length))
        ]

    def make_sentence():
        return "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(rng.randrange(6))
        )

    def make_paper():
        duplicate_ids = EDGE_CASE_IDS + [f"id{n}" for n in range(30)]
        ids = [HOT_ID, rng.choice(duplicate_ids), f"x{rng.randrange(999)}"]
        return {
            "article_id": rng.choice(ids),
            "article_text": make_nullable_list(make_sentence, 6),
            "abstract_text": make_nullable_list(
                lambda: f"<S> {make_sentence()} </S>", 3
            ),
            "section_names": make_nullable_list(lambda: rng.choice(HEADINGS), 5),
            "sections": make_nullable_list(
                lambda: make_nullable_list(make_sentence, 2), 5
            ),
            "labels": rng.choice([None, None, "", "a"]),
        }

    def make_timestamp():
        midnight = datetime(2024, 3, 1) + timedelta(days=rng.randrange(3))
        return midnight - timedelta(microseconds=rng.randrange(2))

    def make_token_count():
        return rng.choice(
            [None, 0, 1, 2, 512, 513, 16_384, 16_385, 7, 7, 7, rng.randrange(9_000)]
        )

    def make_json_line():
        extra_fields = {
            "subject": "é\n",
            "edition": rng.choice([1, "1", None]),
            "origin": {"batch": [1]},
        }
        fields = [
            item for item in (make_paper() | extra_fields).items() if rng.random() < 0.8
        ]
        rng.shuffle(fields)
        return rng.choice(["", " "]) + json.dumps(
            dict(fields), ensure_ascii=rng.random() < 0.5
        )

    def shuffle_and_assign_ids(rows, id_column="line_id"):
        return [
            {id_column: 10 * n - 50, **row}
            for n, row in enumerate(rng.sample(rows, len(rows)))
        ]

    # These exceed the token budget under both tokenizers, LED only and PX only, respectively.
    oversized_papers = [
        make_paper()
        | {"article_text": [text], "section_names": ["results"], "orig_split": "val"}
        for text in ("the " * 17_000, "漢字 " * 3_000, " \ufdfa" * 3_500)
    ]
    splits = ["train", "val", "test"]
    papers = [make_paper() | {"orig_split": rng.choice(splits)} for _ in range(240)]
    papers = [
        row | {"loaded_at": make_timestamp()}
        for row in papers + papers[:10] + oversized_papers
    ]
    counted_papers = [
        make_paper()
        | {
            "led_tokens": make_token_count(),
            "px_tokens": make_token_count(),
            "counted_at": make_timestamp(),
        }
        for _ in range(240)
    ]
    lines = (
        [make_json_line() for _ in range(120)] + ["{}"] + (BAD_LINES + BLANK_LINES) * 2
    )
    revisions = shuffle_and_assign_ids(
        [make_paper() | {"revised_at": make_timestamp()} for _ in range(90)],
        "revision_id",
    )
    flat_papers = [
        {
            "article_id": rng.choice(EDGE_CASE_IDS),
            "body_text": text,
            "summary_text": f"<S>{text}</S>",
        }
        for text in [None, *(make_sentence() for _ in range(30))]
    ]
    documents = [
        {"text": text, "lang": rng.choice(["en", "EN", None])}
        for text in [None, "the " * 17_000, *(make_sentence() for _ in range(30))]
    ]
    return {
        "papers": shuffle_and_assign_ids(papers),
        "counted_papers": shuffle_and_assign_ids(counted_papers + counted_papers[:10]),
        "paper_lines": shuffle_and_assign_ids(
            [
                {"file_name": f"{rng.choice(splits)}.txt", "raw_line": text}
                for text in lines + lines[:5]
            ]
        ),
        "paper_revisions": revisions + revisions[:7],
        "flat_papers": flat_papers + flat_papers[:3],
        "held_ids": [
            {"article_id": held_id}
            for held_id in [HOT_ID, HOT_ID, None, "", "dorn1", "id3"]
        ],
        "documents": shuffle_and_assign_ids(documents, "doc_id"),
    }

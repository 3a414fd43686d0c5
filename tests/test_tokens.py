"""Tests that per-word, batched token counts match full-text tokenization."""

import json
import os

import pyarrow as pa
import pytest
import tokenizers as tokenizer_library
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Regex, normalizers, pre_tokenizers

from longfolio.functions.tokenizers import (
    BytePairTokenizer,
    JsonTokenizer,
    SentencePieceTokenizer,
    UnigramTokenizer,
)
from longfolio.functions.tokens import BatchCounter
from longfolio.operators.counting import with_token_counts
from longfolio.queries import tokens
from longfolio.sources import vocabularies
from tests import brute_force
from tests.corpora import SEPARATORS, WORDS
from tests.helpers import assert_same_rows
from tests.piece_models import build_sentencepiece_model

FRAGMENTS = [*WORDS, *SEPARATORS, *SEPARATORS, "'", "s", "<mask>"]
FRAGMENTS += ["\x85", "\u1680", "\u2003", "\u3000", "—", "\x7f", "\ufeff", "\u200b"]

# Synthetic test vocabulary. Most characters outside Latin-1 are out of vocabulary.
CHARACTERS = sorted(
    {c for c in "".join(FRAGMENTS) if c.isprintable() and " " < c <= "\xff"}
)
STEMS = {
    *CHARACTERS,
    *(word[:end] for word in WORDS if word.isalpha() for end in range(2, 9)),
}
PIECES = {"▁", *STEMS, *(f"▁{stem}" for stem in STEMS)}

texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


def make_batch_counter(tokenizer):
    """Return a function that counts tokens per text, using an Arrow slice with a nonzero offset."""
    counter = BatchCounter([tokenizer])
    return lambda batch: counter.count(pa.array(["x y", *batch, " z"])[1:-1])[
        0
    ].tolist()


def assert_counts_match_reference(tokenizer, reference_counter):
    count_tokens = make_batch_counter(tokenizer)

    @given(texts)
    @settings(max_examples=300, deadline=None, database=None)
    def check_batch(batch):
        assert count_tokens(batch) == [reference_counter(text or "") for text in batch]

    check_batch()


@pytest.fixture(scope="module")
def byte_level():
    """Return an LED-style tokenizer built from a public vocabulary, and its JSON definition.

    The definition enables truncation, which token counting must ignore.
    """
    path = f"{os.environ['TOKENIZER_DIR']}/{tokens.DEFAULT_LED_FILE}"
    pretrained = json.loads(tokenizer_library.Tokenizer.from_file(path).to_str())[
        "model"
    ]
    merges = map(tuple, pretrained["merges"])
    # The public vocabulary never merges spaces, which would hide how runs of spaces are split.
    vocab = pretrained["vocab"] | {"ĠĠ": len(pretrained["vocab"])}
    model = tokenizer_library.ByteLevelBPETokenizer(vocab, [*merges, ("Ġ", "Ġ")])
    mask = tokenizer_library.AddedToken("<mask>", lstrip=True)
    model.add_special_tokens(["<s>", "</s>", mask])
    model.post_processor = tokenizer_library.processors.RobertaProcessing(
        ("</s>", 2), ("<s>", 0)
    )
    model.enable_truncation(4)
    definition = model.to_str().encode()
    model.no_truncation()
    return model, definition


@pytest.fixture(scope="module")
def published(sample, tmp_path_factory):
    """Return a temporary folder containing the sample corpus's tokenizer files."""
    folder = tmp_path_factory.mktemp("published")
    for file in sample.rows("tokenizer_files"):
        (folder / file["file_name"]).write_bytes(file["content"])
    return folder


@pytest.mark.parametrize("name", ["led", "px"])
def test_vocabulary_table_tokenizers_match_brute_force(sample, tokenizers, name):
    assert_counts_match_reference(tokenizers[name], sample.counters[name])


def test_bpe_merges_by_pair_rank_then_leftmost_first():
    merges = ((b"b", b"c"), (b"a", b"b"), (b"ab", b"c"), (b"x", b"x"), (b"x", b"xx"))
    assert make_batch_counter(BytePairTokenizer(merges, 0))(
        ["abc", "xxx", "xxxx", ""]
    ) == [2, 2, 2, 0]


def test_unigram_breaks_ties_by_fewest_pieces_and_fuses_unknown_tokens():
    pieces = dict.fromkeys("▁abcd", -1.0) | {"cd": -2.0, "abc": -3.0, "a?": -0.1}
    count_tokens = make_batch_counter(UnigramTokenizer(tuple(pieces.items()), 0))
    assert count_tokens(["abcd", "a?!b", "? ?", " \t", "ａ"]) == [3, 4, 4, 0, 2]


@pytest.mark.parametrize(
    "batch", [[None], [""], [None, ""], [" "], ["a"], ["a", " b", "", " "]]
)
def test_batch_counter_handles_null_empty_and_short_texts(sample, tokenizers, batch):
    (counts,) = BatchCounter([tokenizers["led"]]).count(pa.array(batch, pa.string()))
    assert counts.tolist() == [sample.led(text or "") for text in batch]


def test_word_cache_eviction_does_not_change_counts(sample, tokenizers, monkeypatch):
    monkeypatch.setattr("longfolio.functions.tokens.MAX_REMEMBERED_WORDS", 3)
    assert_counts_match_reference(tokenizers["led"], sample.led)


def test_very_long_word_is_not_truncated(tokenizers):
    for tokenizer in tokenizers.values():
        short_count, long_count = make_batch_counter(tokenizer)(
            ["qz" * 100, "qz" * 100_000]
        )
        assert long_count > 900 * short_count


def test_byte_level_json_tokenizer_matches_library(byte_level):
    model, definition = byte_level
    assert JsonTokenizer(definition).counts_by_word()
    assert_counts_match_reference(
        JsonTokenizer(definition), lambda text: len(model.encode(text))
    )


def test_tokenizer_loaded_from_vocab_and_merges_matches_library(
    spark, byte_level, tmp_path
):
    model, _ = byte_level
    model.save_model(str(tmp_path))
    (tmp_path / "vocab.json").write_text(json.dumps(model.get_vocab()))
    tokenizer = vocabularies.load_tokenizer(spark, str(tmp_path), special_tokens=2)
    assert tokenizer.counts_by_word()
    assert_counts_match_reference(tokenizer, lambda text: len(model.encode(text)))


@pytest.mark.parametrize(("scheme", "by_word"), [("always", True), ("first", False)])
def test_unigram_json_tokenizer_matches_library(scheme, by_word):
    scored_pieces = [
        (piece, -5 - n / 1024) for n, piece in enumerate(["<unk>", *sorted(PIECES)])
    ]
    model = tokenizer_library.Tokenizer(
        tokenizer_library.models.Unigram(scored_pieces, 0, False)
    )
    collapse_spaces = normalizers.Replace(Regex(" {2,}"), " ")
    model.normalizer = normalizers.Sequence([normalizers.NFKC(), collapse_spaces])
    metaspace = pre_tokenizers.Metaspace(prepend_scheme=scheme)
    model.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), metaspace]
    )
    model.add_special_tokens(["<unk>", "<mask>"])
    tokenizer = JsonTokenizer(model.to_str().encode(), 1)
    assert tokenizer.counts_by_word() == by_word
    assert_counts_match_reference(tokenizer, lambda text: len(model.encode(text)) + 1)


def test_falls_back_to_full_text_when_tokens_can_span_words():
    merges = [(character, " ") for character in CHARACTERS]
    vocab = {
        token: n for n, token in enumerate([" ", *CHARACTERS, *map("".join, merges)])
    }
    model = tokenizer_library.Tokenizer(tokenizer_library.models.BPE(vocab, merges))
    tokenizer = JsonTokenizer(model.to_str().encode(), 0)
    assert not tokenizer.counts_by_word()
    assert_counts_match_reference(tokenizer, lambda text: len(model.encode(text)))


@pytest.mark.parametrize(
    ("pieces", "options"),
    [
        (PIECES, {}),
        (PIECES | {f"{a}▁{b}" for a in CHARACTERS for b in CHARACTERS}, {}),
        (PIECES, {"add_dummy_prefix": False}),
        ({"▁", *STEMS, *(f"{stem}▁" for stem in STEMS)}, {"marks_end": True}),
        (PIECES | {"▁▁", "▁▁▁"}, {"remove_extra_whitespaces": False}),
        (
            PIECES | {"▁▁", "▁▁▁"},
            {
                "model_type": "bpe",
                "byte_fallback": True,
                "rule_name": "identity",
                "remove_extra_whitespaces": False,
            },
        ),
    ],
)
def test_sentencepiece_tokenizer_matches_library(pieces, options):
    model, definition = build_sentencepiece_model(pieces, **options)
    assert_counts_match_reference(
        SentencePieceTokenizer(definition), lambda text: len(model.encode(text)) + 1
    )


def test_queries_count_tokens_from_tokenizer_files(
    spark, awkward, byte_level, tmp_path
):
    (led, led_bytes), (px, px_bytes) = byte_level, build_sentencepiece_model(PIECES)
    (tmp_path / "led.json").write_bytes(led_bytes)
    (tmp_path / "px.model").write_bytes(px_bytes)
    expected = []
    for paper in awkward.rows("papers"):
        paper_texts = [
            brute_force.joined(paper[name])
            for name in ("article_text", "abstract_text")
        ]
        counts = [len(led.encode(t)) for t in paper_texts] + [
            len(px.encode(t)) + 1 for t in paper_texts
        ]
        expected.append((paper["line_id"], *counts))
    paths = f"{tmp_path}/led.json", f"{tmp_path}/px.model"
    assert_same_rows(
        tokens.pretrained_token_counts(spark, awkward.folder, *paths), expected
    )
    assert_same_rows(
        tokens.sentencepiece_token_counts(spark, awkward.folder, paths[1]),
        [(row[0], *row[3:]) for row in expected],
    )


def test_counts_are_independent_of_arrow_batch_size(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    counts_df = tokens.bpe_token_counts(session, awkward.folder, special_tokens=5)
    expected = [
        (paper["line_id"], paper["led_tokens"] + 3) for paper in awkward.counted
    ]
    assert_same_rows(counts_df.drop("summary_tokens"), expected)


def test_invalid_utf8_counts_as_replacement_character(spark, sample, tokenizers):
    # Synthetic input containing an invalid UTF-8 byte.
    df = spark.range(1).selectExpr("string(X'6120FF2062') AS text")
    row = (
        with_token_counts(df, {"n": col("text")}, tokenizers)
        .select("led_n", "px_n")
        .first()
    )
    assert row == (sample.led("a \ufffd b"), sample.px("a \ufffd b"))


def test_load_tokenizer_enforces_custom_size_limits(spark, sample, published):
    with pytest.raises(ValueError, match="at most 10 entries"):
        vocabularies.load_tokenizer(
            spark, f"{sample.folder}/bpe_merges.parquet", max_entries=10
        )
    with pytest.raises(ValueError, match="larger than 10 bytes"):
        vocabularies.load_tokenizer(spark, f"{published}/led.json", max_bytes=10)


@pytest.mark.parametrize(
    ("name", "added"), [("bare.json", 0), ("px.json", 1), ("led.json", 2)]
)
def test_special_tokens_come_from_tokenizer_file_unless_overridden(
    spark, awkward, published, name, added
):
    path = f"{published}/{name}"
    model = tokenizer_library.Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    reference_counts = {
        paper["line_id"]: len(model.encode(brute_force.joined(paper["article_text"])))
        for paper in awkward.rows("papers")
    }
    counts_df = tokens.pretrained_token_counts(
        spark, awkward.folder, path, path, px_special_tokens=7
    )
    assert_same_rows(
        counts_df.select("line_id", "led_text_tokens", "px_text_tokens"),
        [
            (line_id, count, count - added + 7)
            for line_id, count in reference_counts.items()
        ],
    )

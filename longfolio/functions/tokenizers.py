"""Tokenizer types supported for token counting.

Each is a serializable definition that is sent to tasks, where it loads the underlying tokenizer.
"""

import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import regex
import sentencepiece
import tokenizers

from longfolio.shipping import register_module_by_value

register_module_by_value(__name__)

# The pre-tokenization pattern that byte-level BPE models apply before merging.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The word-start marker in SentencePiece vocabularies.
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"

# Strings that LED always encodes as a single token. The mask token consumes the preceding space.
RESERVED_TOKENS = ("<s>", "</s>", "<pad>", "<unk>", "<mask>")

# Tiny per-piece penalty that breaks ties between unigram segmentations in favour of fewer pieces.
_PIECE_PENALTY = 2.0**-36


class Tokenizer(Protocol):
    """The tokenizer interface required by :func:`longfolio.functions.tokens.token_counts`."""

    special_tokens: int
    """The number of tokens that the model adds to every text."""

    marks_start: bool
    """Whether a word's token count may differ at the start of a text."""

    def counts_by_word(self) -> bool:
        """Return True if no token can span a word and the space after it."""

    def load(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens, excluding special tokens."""


@dataclass(frozen=True)
class BytePairTokenizer:
    """Byte-level BPE, as in LED, defined by its merges in priority order."""

    merges: tuple[tuple[bytes, bytes], ...]
    special_tokens: int = 2
    marks_start = False

    def counts_by_word(self) -> bool:
        return True

    def load(self) -> Callable[[str], int]:
        # Latin-1 maps every byte to a distinct character, which is all the model needs.
        pairs = [
            (left.decode("latin-1"), right.decode("latin-1"))
            for left, right in self.merges
        ]
        symbols = {chr(byte) for byte in range(256)}
        symbols.update(
            symbol for left, right in pairs for symbol in (left, right, left + right)
        )
        vocab = {symbol: token_id for token_id, symbol in enumerate(symbols)}
        tokenize = tokenizers.models.BPE(vocab, pairs, cache_capacity=0).tokenize
        split = regex.compile(BYTE_LEVEL_PATTERN).findall

        def count(text: str) -> int:
            return sum(
                [
                    len(tokenize(match.encode().decode("latin-1")))
                    for match in split(text)
                ]
            )

        return count


@dataclass(frozen=True)
class UnigramTokenizer:
    """A unigram model, as in Pegasus-X, defined by its pieces and their log probabilities."""

    pieces: tuple[tuple[str, float], ...]
    special_tokens: int = 1
    marks_start = False

    def counts_by_word(self) -> bool:
        return True

    def load(self) -> Callable[[str], int]:
        # A run of out-of-alphabet characters is one unknown token, so drop pieces containing any.
        alphabet = {piece for piece, _ in self.pieces if len(piece) == 1}
        valid_pieces = [
            (piece, score - _PIECE_PENALTY)
            for piece, score in self.pieces
            if piece and alphabet.issuperset(piece)
        ]
        tokenize = tokenizers.models.Unigram(
            [("unknown token", 0.0), *valid_pieces], 0
        ).tokenize
        split = regex.compile(r"\S+").findall

        def count(text: str) -> int:
            words = split(unicodedata.normalize("NFKC", text))
            return sum([len(tokenize(WORD_START + word)) for word in words])

        return count


@dataclass(frozen=True)
class JsonTokenizer:
    """The contents of a pretrained ``tokenizer.json``, used without truncation or padding."""

    definition: bytes
    special_tokens: int = 2
    marks_start = False

    @classmethod
    def as_published(cls, definition: bytes) -> "JsonTokenizer":
        """Build a tokenizer, reading the number of special tokens from its definition."""
        model = tokenizers.Tokenizer.from_buffer(definition)
        return cls(definition, model.num_special_tokens_to_add(is_pair=False))

    @classmethod
    def from_merges(
        cls, vocab: bytes, merges: bytes, special_tokens: int = 2
    ) -> "JsonTokenizer":
        """Build a byte-level model from the contents of ``vocab.json`` and ``merges.txt``."""
        ids = json.loads(vocab)
        lines = merges.decode().splitlines()
        pairs = [
            tuple(line.split())
            for line in lines
            if line and not line.startswith("#version")
        ]
        model = tokenizers.ByteLevelBPETokenizer(ids, pairs)
        model.add_special_tokens(
            [
                tokenizers.AddedToken(t, lstrip=t == "<mask>")
                for t in RESERVED_TOKENS
                if t in ids
            ]
        )
        return cls(model.to_str().encode(), special_tokens)

    def counts_by_word(self) -> bool:
        """Return True for LED- or Pegasus-X-style models; others must tokenize whole texts."""
        config = json.loads(self.definition)
        added_tokens = config.get("added_tokens", ())
        if any(
            token.get("rstrip") or " " in token["content"] for token in added_tokens
        ):
            return False
        normalizers = _steps(config.get("normalizer"), "normalizers")
        match _steps(config.get("pre_tokenizer"), "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False} as byte_level]:
                return byte_level.get("use_regex", True) and not normalizers
            case [{"type": "WhitespaceSplit"}, {"type": "Metaspace"} as metaspace]:
                has_uniform_prefix = metaspace.get("prepend_scheme") != "first"
                return has_uniform_prefix and all(
                    map(_preserves_word_boundaries, normalizers)
                )
            case _:
                return False

    def load(self) -> Callable[[str], int]:
        model = tokenizers.Tokenizer.from_buffer(self.definition)
        model.no_truncation()
        model.no_padding()
        return lambda text: len(model.encode(text, add_special_tokens=False))


def _steps(stage: dict | None, sequence_key: str) -> list[dict]:
    """List the steps of a ``tokenizer.json`` stage, which may be absent, one step or a sequence."""
    return stage.get(sequence_key, [stage]) if stage else []


def _preserves_word_boundaries(normalizer: dict) -> bool:
    whitespace_normalizer = {
        "type": "Replace",
        "pattern": {"Regex": " {2,}"},
        "content": " ",
    }
    return (
        normalizer["type"] in ("Precompiled", "NFKC")
        or normalizer == whitespace_normalizer
    )


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """The contents of a pretrained SentencePiece ``.model`` file."""

    definition: bytes
    special_tokens: int = 1
    marks_start = True

    def counts_by_word(self) -> bool:
        """Return True if every word starts a new piece; other models must tokenize whole texts."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
        pieces = model.id_to_piece(list(range(len(model))))
        if WORD_START not in pieces or model.normalize("a") != f"{WORD_START}a":
            return False
        if any(WORD_START in piece.lstrip(WORD_START) for piece in pieces):
            return False
        # Unless whitespace is collapsed, normalization must not turn a word's end into whitespace.
        characters = "".join(map(chr, range(ord("!"), 0xD800)))
        preserves_characters = model.normalize(characters).endswith(characters)
        return preserves_characters or model.normalize("a  b") == model.normalize("a b")

    def load(self) -> Callable[[str], int]:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
        return lambda text: len(model.encode(text))

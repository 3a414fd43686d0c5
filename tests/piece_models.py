"""Build SentencePiece models from a list of pieces, serialized in the library's protobuf format."""

import random
import struct

import sentencepiece

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES, TRAINER = 1, 2
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE, MARKS_END, BYTE_FALLBACK = 3, 24, 35
NORMAL, UNKNOWN, BYTE = 1, 2, 6
MODEL_TYPES = {"unigram": 1, "bpe": 2}


def encode_varint(value):
    low_bits, high_bits = value % 128, value // 128
    return (
        bytes([low_bits + 128]) + encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_sentencepiece_model(
    pieces,
    model_type="unigram",
    marks_end=False,
    byte_fallback=False,
    **normalizer_options,
):
    """Return a processor and serialized model for ``pieces``, with random scores to avoid ties."""
    piece_types = {"<unk>": UNKNOWN} | dict.fromkeys(sorted(pieces), NORMAL)
    if byte_fallback:
        piece_types |= {f"<0x{value:02X}>": BYTE for value in range(256)}
    rng = random.Random(1)
    entries = (
        field(TEXT, piece.encode())
        + field(SCORE, rng.uniform(-9, -5))
        + field(KIND, piece_type)
        for piece, piece_type in piece_types.items()
    )
    model_type_field = field(MODEL_TYPE, MODEL_TYPES[model_type])
    trainer_spec = (
        model_type_field
        + field(MARKS_END, marks_end)
        + field(BYTE_FALLBACK, byte_fallback)
    )
    defaults = {
        "rule_name": "nmt_nfkc",
        "add_dummy_prefix": True,
        "remove_extra_whitespaces": True,
    }
    normalizer = sentencepiece.SentencePieceNormalizer(
        escape_whitespaces=True, **defaults | normalizer_options
    )
    piece_fields = b"".join(field(PIECES, entry) for entry in entries)
    model_proto = (
        piece_fields
        + field(TRAINER, trainer_spec)
        + normalizer.serialized_model_proto()
    )
    return sentencepiece.SentencePieceProcessor(model_proto=model_proto), model_proto

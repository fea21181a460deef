"""Load the vocabulary from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, ADD_DUMMY_PREFIX = 3, 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = data[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """Piece texts, scores and types indexed by token ID, with the raw model bytes in ``file``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    merges_pairs: bool
    adds_space: bool
    file: bytes


def load_piece_model(path: str | os.PathLike | None = None) -> PieceModel:
    """Load a unigram or BPE model, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    model_fields = list(_fields(model_bytes))
    pieces = [
        dict(_fields(payload))
        for field_number, payload in model_fields
        if field_number == PIECES
    ]
    trainer_spec, normalizer_spec = (
        dict(_fields(dict(model_fields).get(n, b""))) for n in (TRAINER, NORMALIZER)
    )
    kinds = tuple(piece.get(PIECE_KIND, NORMAL) for piece in pieces)
    model_type = trainer_spec.get(MODEL_TYPE, UNIGRAM)
    if model_type not in (UNIGRAM, BPE) or not set(kinds) <= {
        NORMAL,
        UNKNOWN,
        CONTROL,
        BYTE,
    }:
        raise ValueError(
            "Only unigram and BPE models without user-defined pieces are supported"
        )
    return PieceModel(
        pieces=tuple(piece[PIECE_TEXT].decode() for piece in pieces),
        scores=tuple(
            struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0] for piece in pieces
        ),
        kinds=kinds,
        merges_pairs=model_type == BPE,
        adds_space=bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True)),
        file=model_bytes,
    )

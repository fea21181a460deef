"""SentencePiece encoding and decoding of a corpus, in one scan with no shuffle.

The ``sentencepiece`` package only applies the model's normalisation table; segmentation is
handled by ``Segmenter``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from returnrisk.llm.arrays import Kernel, as_bytes, map_column, sizes_to_offsets
from returnrisk.llm.piece_model import BYTE, CONTROL, SPACE_MARKER, UNKNOWN, PieceModel
from returnrisk.llm.segmenter import Segmenter
from returnrisk.schemas import quote_columns

UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "


def _make_encoder(model: PieceModel) -> Kernel:
    normalize = SentencePieceProcessor(model_proto=model.file).normalize
    segmenter = Segmenter(model)

    def encode_texts(texts: pa.Array) -> list:
        ids = segmenter.ids(
            [normalize(text).decode() for text in as_bytes(texts).to_pylist()]
        )
        return [ids, ids.value_lengths()]

    return encode_texts


def _decode_piece(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
        .get(kind, piece.replace(SPACE_MARKER, " "))
        .encode()
    )


def _make_decoder(model: PieceModel) -> Kernel:
    piece_bytes = pa.array(map(_decode_piece, model.pieces, model.kinds), pa.binary())
    prefix = b" " if model.adds_space else b""

    def decode_ids(id_lists: pa.ListArray) -> list:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(piece_bytes)), ids, model.kinds.index(UNKNOWN)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, piece_bytes.take(ids)), b""
        )
        return [
            [
                text.removeprefix(prefix).decode(errors="replace")
                for text in joined.to_pylist()
            ]
        ]

    return decode_ids


def _make_roundtrip_encoder(model: PieceModel) -> Kernel:
    encode_texts = _make_encoder(model)
    decode_ids = _make_decoder(model)

    def encode_and_check(texts: pa.Array) -> list:
        ids, token_counts = encode_texts(texts)
        decoded = pa.array(decode_ids(ids)[0], texts.type)
        return [ids, token_counts, pc.equal(decoded, texts.fill_null(""))]

    return encode_and_check


def _passthrough_columns(df: DataFrame, replaced_columns: Sequence[str]) -> list[str]:
    return quote_columns(
        [name for name in df.columns if name.lower() not in replaced_columns]
    )


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace the ``token_ids``, ``n_tokens`` and ``round_trips`` columns.

    No BOS or EOS token is added, and special token names are treated as plain text. Null or empty
    text produces no tokens. ``round_trips`` is true if decoding reproduces the text. It is false
    if the model's normalisation changes the text, or if the text contains the space marker U+2581.
    """
    passthrough_cols = _passthrough_columns(
        documents, ["token_ids", "n_tokens", "round_trips"]
    )
    output_schema = "token_ids array<int>, n_tokens bigint, round_trips boolean"
    text = F.make_valid_utf8("text")
    return map_column(
        documents,
        passthrough_cols,
        text,
        lambda: _make_roundtrip_encoder(model),
        output_schema,
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, replacing any existing column of that name.

    A null list decodes to an empty string. Control tokens are dropped, null or out-of-vocabulary
    IDs decode as the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    ids = df["token_ids"].cast("array<bigint>")
    passthrough_cols = _passthrough_columns(df, ["text"])
    return map_column(
        df, passthrough_cols, ids, lambda: _make_decoder(model), "text string"
    )

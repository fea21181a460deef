import random
import struct

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from returnrisk.llm import queries
from returnrisk.llm.piece_model import SPACE_MARKER, load_piece_model
from returnrisk.llm.segmenter import Segmenter
from returnrisk.llm.tokenization import decode, encode
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.file)


def write_sentencepiece_model(path, pieces: dict[str, float], kind: int = 1):
    """Write a synthetic unigram model in the SentencePiece protobuf format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0.0, 2),
        *((text, score, kind) for text, score in pieces.items()),
    ]
    payloads = [
        encode_field(1, t.encode()) + b"\x15" + struct.pack("<f", s) + bytes([0x18, k])
        for t, s, k in entries
    ]
    path.write_bytes(b"".join(encode_field(1, payload) for payload in payloads))
    return path


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, model, library):
    texts = [random_text(seed, 80, "aeinrst -.=\n1éд") for seed in range(40)]
    texts += [
        "<s> </s> <unk> <0x41>",
        "  two  gaps" + " " * 37,
        "=" * 300,
        "\U0010ffff𒀀",
        random_text(1, 100_000),
    ]
    rows = with_edge_case_rows(texts)
    encoded_df = encode(documents(spark, rows), model)
    expected_ids = [library.encode(text or "") for _, text in rows]
    assert_same_rows(
        decode(encoded_df, model).select(
            "doc_id", "token_ids", "n_tokens", "round_trips", "text", "key"
        ),
        [
            (doc_id, ids, len(ids), True, text or "", "extra")
            for (doc_id, text), ids in zip(rows, expected_ids)
        ],
    )


def test_sample_encoding_matches_sentencepiece(spark, sample_tables, library):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(docs["doc_id"], library.encode(docs["text"]))
    ]
    assert_same_rows(queries.sentencepiece_tokens(spark, sample_tables), expected)


def test_unigram_segmentation_scores_match_sentencepiece(tmp_path):
    rng = random.Random(1)
    pieces = [
        "a",
        "b",
        "c",
        SPACE_MARKER,
        *(
            "".join(rng.choices(f"abc{SPACE_MARKER}", k=rng.randint(2, 5)))
            for _ in range(90)
        ),
    ]
    model = load_piece_model(
        write_sentencepiece_model(
            tmp_path / "model", {p: -rng.uniform(1, 9) for p in pieces}
        )
    )
    processor = SentencePieceProcessor(model_proto=model.file)
    texts = ["???", "?", *(random_text(seed, 10, "aaabbbccc?") for seed in range(200))]
    actual = (
        Segmenter(model).ids([processor.normalize(text) for text in texts]).to_pylist()
    )
    for actual_ids, expected_ids in zip(actual, processor.encode(texts), strict=True):
        assert processor.decode(actual_ids) == processor.decode(expected_ids)
        assert sum(model.scores[token_id] for token_id in actual_ids) == pytest.approx(
            sum(model.scores[token_id] for token_id in expected_ids)
        )


def test_handles_invalid_ids_space_marker_and_empty_input(spark, model, library):
    hello_ids = library.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None],
        [-5, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, token_ids array<int>")
    expected = ["", "", "Hello", "⁇ ", "⁇  ⁇ ", "�"]
    assert_same_rows(decode(df, model).select("n", "text"), list(enumerate(expected)))
    assert (
        not encode(documents(spark, [(1, f"a{SPACE_MARKER}b")]), model)
        .first()
        .round_trips
    )
    assert encode(documents(spark, [(1, None)]), model).first().token_ids == []
    assert decode(encode(documents(spark, []), model), model).isEmpty()


def test_rejects_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        load_piece_model(
            write_sentencepiece_model(tmp_path / "model", {"a": 0.0}, kind=4)
        )

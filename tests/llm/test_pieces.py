import random
import struct
import time

import pytest
from sentencepiece import SentencePieceProcessor

from skillsift.llm.pieces import decode_pieces, encode_pieces, load_model
from skillsift.llm.queries import default_piece_model, piece_round_trips
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import collect_dicts, read_table_rows, collect_sorted_tuples


def build_unigram_model(scores):
    """Serialize piece scores as a synthetic unigram model protobuf without byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        serialize_piece("<unk>", 0, piece_type=2),
        *(serialize_piece(*entry) for entry in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


def assert_matches_sentencepiece(spark, model_path, texts):
    processor = SentencePieceProcessor(model_file=model_path)
    model = load_model(spark, model_path)
    encoded_df = encode_pieces(make_documents_df(spark, enumerate(texts)), model)
    rows = collect_dicts(decode_pieces(encoded_df, model, "decoded"))
    assert len(rows) == len(texts)
    for row in rows:
        expected_ids = processor.encode(row["text"] or "")
        assert (row["piece_ids"], row["n_pieces"]) == (
            expected_ids,
            len(expected_ids),
        ), row["text"]
        assert row["decoded"] == processor.decode(expected_ids)


def test_bpe_encoding_matches_sentencepiece(spark):
    rng = random.Random(14)
    processor = SentencePieceProcessor(model_file=default_piece_model())
    pieces = [
        processor.id_to_piece(id_).replace("▁", " ") for id_ in range(len(processor))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"a{' ' * n}b{'=' * n}{' ' * n}" for n in range(70)),
        *("".join(rng.choices(pieces, k=30)) for _ in range(1500)),
        *("".join(rng.choices("ab \n\r-é漢\U0001f9ea▁", k=60)) for _ in range(300)),
        "<s> </s> <unk> <0x41>",
        random_text(rng, 60_000),
        "ab" * 3000,
    ]
    assert_matches_sentencepiece(spark, default_piece_model(), texts)


@pytest.mark.parametrize("across_words", [[], ["a▁b", "c▁"]])
def test_unigram_encoding_matches_sentencepiece(spark, tmp_path, across_words):
    rng = random.Random(15)
    multichar_pieces = [
        "ab",
        "bc",
        "ca",
        "abc",
        "cab",
        "bca",
        "▁a",
        "▁ab",
        "▁c",
        "▁bca",
        *across_words,
    ]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        build_unigram_model(
            {p: -rng.randint(64, 512) / 64 for p in [*"abc▁", *multichar_pieces]}
        )
    )
    texts = [
        " ".join("".join(rng.choices("abcabcx", k=3)) for _ in range(9))
        for _ in range(200)
    ]
    assert_matches_sentencepiece(spark, str(model_path), [*texts, "xx", "xx", "", None])


def test_decodes_null_special_and_out_of_range_ids(spark):
    id_lists = [None, [], [1, 264, None, 264, 2], [0], [-5], [10**6], [3 + 0xFF]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, piece_ids array<int>"
    )
    decoded_df = decode_pieces(encoded_df, load_model(spark, default_piece_model()))
    expected = ["", "", "a a", " ⁇ ", " ⁇ ", " ⁇ ", "\ufffd"]
    assert collect_sorted_tuples(decoded_df, "n", "text") == list(enumerate(expected))


def test_query_round_trips_and_matches_sentencepiece(spark, sample_data):
    processor = SentencePieceProcessor(model_file=default_piece_model())
    expected = {
        r["doc_id"]: processor.encode(r["text"])
        for r in read_table_rows(sample_data, "documents")
    }
    rows = collect_dicts(piece_round_trips(spark, sample_data))
    assert {row["doc_id"]: row["piece_ids"] for row in rows} == expected
    assert all(row["round_trip"] for row in rows)


def test_encodes_megabyte_without_spaces_within_time_limit(spark):
    text = random_text(random.Random(18), 170_000).replace(" ", "")
    start_time = time.monotonic()
    assert_matches_sentencepiece(
        spark, default_piece_model(), [text, "漢字\U0001f9ea" * 20_000]
    )
    assert len(text) > 1_000_000 and time.monotonic() - start_time < 90

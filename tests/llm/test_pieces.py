"""Test encoded token IDs and offsets against the SentencePiece library."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from scorebox.llm import inputs, pieces, queries
from scorebox.llm.pieces import PieceModel
from scorebox.sources.scratch import create_small_df
from tests.builders import read_table, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    make_documents_df_from_pairs,
    with_conflicting_columns,
)

# Protobuf fragments that override a setting or add a piece when appended to a serialized model.
SPACE_AS_SUFFIX = b"\x12\x03\xc0\x01\x01"
UNIGRAM = b"\x12\x02\x18\x01"
USER_DEFINED_PIECE = b"\x0a\x09\x0a\x05" + "[ﬁ]".encode() + b"\x18\x04"

FRAGMENTS = [" ", " ", "  ", "\t", "\n", "the", "A", "ing"]
FRAGMENTS += ["ﬁ", "[ﬁ]", "①", "㍿", "e\u0301", "ｶﾞ", "¨", "\u00a0", "\x01", "▁", "🦩"]


def with_normalization_rules(
    model_proto: bytes,
    rule_name: str | None,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
) -> bytes:
    spec = (
        SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        if rule_name
        else b""
    )
    spec += bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces, 0x28, True])
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return model_proto + b"\x1a" + length_varint + spec


def assert_encoding_matches_library(model_proto: bytes) -> None:
    rng = random.Random(0)
    processor = SentencePieceProcessor(model_proto=model_proto)
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(600)
    ]
    for text, actual in zip(
        texts,
        pa.table(PieceModel(model_proto).encode(pa.array(texts))).to_pylist(),
        strict=True,
    ):
        expected = processor.encode_as_offset_mapping(text.encode())
        assert actual["ids"] == expected["ids"], text
        assert (
            list(zip(actual["starts"], actual["ends"], strict=True))
            == expected["offsets"]
        ), text


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(inputs.resolve_tokenizer_path(inputs.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.mark.parametrize("rules", [None, "nmt_nfkc_cf"])
@pytest.mark.parametrize("adds", [True, False])
@pytest.mark.parametrize("squeezes", [True, False])
def test_ids_and_offsets_match_library_across_normalizer_settings(
    model, rules, adds, squeezes
):
    assert_encoding_matches_library(
        with_normalization_rules(model.serialized, rules, adds, squeezes)
    )


@pytest.mark.parametrize(
    "change",
    [SPACE_AS_SUFFIX, UNIGRAM, USER_DEFINED_PIECE],
    ids=["suffix", "unigram", "own"],
)
def test_ids_and_offsets_match_library_across_model_variants(model, change):
    assert_encoding_matches_library(
        with_normalization_rules(model.serialized, "nfkc", True, True) + change
    )


def test_unknown_characters_match_library_without_byte_fallback():
    def serialize_piece(text: str, piece_type: int) -> bytes:
        return (
            bytes([0x0A, len(text.encode()) + 4, 0x0A, len(text.encode())])
            + text.encode()
            + bytes([0x18, piece_type])
        )

    vocabulary = serialize_piece("<unk>", 2) + b"".join(
        serialize_piece(text, 1) for text in ("▁", "t", "h", "e", "th", "the", "▁the")
    )
    assert_encoding_matches_library(
        with_normalization_rules(
            vocabulary + b"\x12\x02\x18\x02", "nmt_nfkc", True, True
        )
    )


def test_round_trip_handles_edge_cases_long_texts_and_duplicates(spark, model, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(0, 100_000))]),
        (None, "twice"),
        (None, "twice"),
    ]
    encoded_df = pieces.encode(
        with_conflicting_columns(
            make_documents_df_from_pairs(spark, rows), "ids", "starts"
        ),
        model,
    )
    actual = encoded_df.withColumn("decoded", pieces.decode("ids", model)).collect()
    assert len(actual) == len(rows)
    for doc_id, ids, starts, ends, decoded in actual:
        source = (dict(rows)[doc_id] or "").encode()
        assert (ids, decoded) == (library.encode(source), library.decode(ids))
        assert (
            b"".join(source[start:end] for start, end in zip(starts, ends, strict=True))
            == source
        )
    assert pieces.encode(make_documents_df(spark, []), model).count() == 0
    assert collect_sorted_rows(
        pieces.encode(make_documents_df(spark, [None]), model)
    ) == [(0, [], [], [])]


def test_handles_invalid_utf8_and_invalid_token_ids(spark, model, library):
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert pieces.encode(invalid_utf8_df, model).first().ids == library.encode(
        "a\ufffdb"
    )
    invalid_ids_df = create_small_df(
        spark, [(None,), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert collect_sorted_rows(
        invalid_ids_df.select(pieces.decode("ids", model).alias("text"))
    ) == [("",), (library.decode([0] * 3),)]


def test_piece_round_trip_digests_match_library(spark, sample, library):
    expected = []
    for row in read_table(sample, "documents"):
        ids = library.encode(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert collect_sorted_rows(queries.piece_round_trip(spark, sample)) == sorted(
        expected
    )

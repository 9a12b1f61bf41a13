"""Parity tests for the reimplemented tokenizer against the reference SentencePiece library."""

import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from airshed.llm.frames import read_corpus_table
from airshed.llm.piece_model import BPE, UNIGRAM, USER_DEFINED, Piece, parse_model
from airshed.llm.pieces import (
    SentencePieceCodec,
    check_parity,
    decode_ids,
    encode_texts,
)
from airshed.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    codec,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)


def encode_proto_field(field_number: int, value: int | bytes) -> bytes:
    """Serialize a single varint or length-delimited protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def build_model_file(
    pieces: list[Piece], algorithm: int, byte_fallback: bool, normalizer_spec: bytes
) -> bytes:
    entries = (
        encode_proto_field(1, text.encode())
        + struct.pack("<Bf", 21, score)
        + encode_proto_field(3, kind)
        for text, score, kind in pieces
    )
    trainer_spec = encode_proto_field(3, algorithm) + encode_proto_field(
        35, byte_fallback
    )
    return (
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, normalizer_spec)
    )


def test_round_trip_on_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        "  <s> two  spaces </s> ",
    ]
    reference = SentencePieceProcessor(model_proto=codec().content)
    docs = with_conflicting_columns(make_documents(spark, texts, [None] * len(texts)))
    rows = decode_ids(encode_texts(docs, codec(), round_trip=True), codec()).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert row.token_ids == (
            None if row.text is None else reference.encode(row.text)
        )
        assert (row.n_tokens, row.decoded, row.round_trip) == (
            len(row.token_ids or []),
            row.text,
            True,
        )
    assert encode_texts(make_documents(spark, []), codec()).collect() == []


def test_parity_on_sample_dataset(spark, sample_dir):
    assert list(
        to_multiset(
            check_parity(read_corpus_table(spark, sample_dir, "documents"), codec()),
            "parity",
        )
    ) == [(True,)]


@settings(deadline=None, max_examples=30)
@given(st.lists(st.text() | st.text(" ▁a=-\n"), min_size=20))
def test_parity_on_arbitrary_text(texts):
    reference = SentencePieceProcessor(model_proto=codec().content)
    assert codec().encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_decodes_control_and_invalid_ids(spark):
    ids_df = create_small_df(
        spark,
        [([1, 272, 2],), ([None, 10**6, -1],), ([3 + 0xC3],), ([],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode_ids(ids_df, codec()).collect()] == [
        "the",
        " ⁇ " * 3,
        "�",
        "",
    ]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
@pytest.mark.parametrize("leading_marker", [False, True])
def test_parity_across_model_configurations(
    tmp_path, algorithm, byte_fallback, rule, leading_marker
):
    """Check parity on models built from the default model's short pieces, with synthetic scores."""
    rng, pieces = random.Random(0), parse_model(codec().content).pieces
    short_pieces = [
        piece
        for piece in pieces[259:]
        if len(piece.text) <= 2 and piece.text.replace("▁", "").isascii()
    ]
    pieces = pieces[: 259 if byte_fallback else 3] + [
        piece._replace(score=-rng.uniform(4, 9)) for piece in short_pieces
    ]
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule
    ).serialized_normalizer_spec()
    normalizer_spec += (
        encode_proto_field(3, leading_marker)
        + encode_proto_field(4, True)
        + encode_proto_field(5, True)
    )
    (tmp_path / "made.model").write_bytes(
        build_model_file(pieces, algorithm, byte_fallback, normalizer_spec)
    )
    custom_codec = SentencePieceCodec(str(tmp_path / "made.model"))
    reference = SentencePieceProcessor(model_proto=custom_codec.content)
    texts = [generate_prose(1, 50), " ﬁve  Ⅳ\t中文 <s> <0x41> "]
    assert custom_codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)
    assert custom_codec.decode(
        custom_codec.encode(pa.array(texts))
    ).to_pylist() == reference.decode(reference.encode(texts))


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
def test_unigram_model_with_user_defined_pieces(tmp_path, rule):
    """Check parity on a model with synthetic scores and overlapping user-defined symbols."""
    rng, pieces = random.Random(0), parse_model(codec().content).pieces
    short_pieces = [
        piece
        for piece in pieces[259:]
        if len(piece.text) <= 2 and piece.text.replace("▁", "").isascii()
    ]
    symbols = ["<mask>", "<mask>s", "<id_1>", "<id_10>", "▁<sep>", "«é»"]
    pieces = pieces[:259] + [Piece(symbol, 0.0, USER_DEFINED) for symbol in symbols]
    pieces += [
        piece._replace(score=-rng.randrange(4096, 9216) / 1024)
        for piece in short_pieces
    ]
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule
    ).serialized_normalizer_spec()
    normalizer_spec += (
        encode_proto_field(3, True)
        + encode_proto_field(4, True)
        + encode_proto_field(5, True)
    )
    (tmp_path / "made.model").write_bytes(
        build_model_file(pieces, UNIGRAM, True, normalizer_spec)
    )
    custom_codec = SentencePieceCodec(str(tmp_path / "made.model"))
    fragments = [
        *(symbol.replace("▁", " ") for symbol in symbols),
        "<mask",
        "<",
        ">",
        " ",
        "the",
        "s",
        "中",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(2000)]
    reference = SentencePieceProcessor(model_proto=custom_codec.content)
    ids = custom_codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert set(range(259, 259 + len(symbols))) <= set(ids.flatten().to_pylist())
    assert custom_codec.decode(ids).to_pylist() == reference.decode(
        reference.encode(texts)
    )


def test_rejects_unsupported_or_malformed_models():
    unsupported_model = codec().content + encode_proto_field(
        1, encode_proto_field(1, b"<mask>") + encode_proto_field(3, USER_DEFINED)
    )
    # The last model is deliberately truncated.
    for content in (b"", unsupported_model, codec().content[:-5]):
        with pytest.raises(ValueError):
            parse_model(content)

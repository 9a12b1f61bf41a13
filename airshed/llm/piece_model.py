"""Parses a SentencePiece model file and builds an equivalent tokenizer with the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Enum values for model types and piece types in the public SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
# Protobuf field numbers of the model, a piece, the trainer spec and the normaliser spec, in that order.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_IS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_LEADING_MARKER = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_UNKNOWN_TEXT = " ⁇ "


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


class SentencePieceModel(NamedTuple):
    """The vocabulary and encoding settings from a model file."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    leading_marker: bool
    squeeze_spaces: bool

    def words_are_independent(self) -> bool:
        """Return whether splitting a text at a space between words and encoding each part gives the same token ids."""
        return self.leading_marker and not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )


def parse_model(content: bytes) -> SentencePieceModel:
    """Parse a unigram or BPE model. Raises ``ValueError`` if it is corrupt or cannot be reproduced exactly."""
    fields = list(_iter_protobuf_fields(content))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    pieces = [
        Piece(
            entry[_TEXT].decode(),
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
            entry.get(_KIND, NORMAL),
        )
        for entry in entries
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    piece_types = {piece.kind for piece in pieces}
    if UNKNOWN not in piece_types or trainer.get(_ALGORITHM, UNIGRAM) not in (
        UNIGRAM,
        BPE,
    ):
        raise ValueError("This is no unigram or BPE model of SentencePiece.")
    if (
        UNUSED in piece_types
        or trainer.get(_MARKER_IS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True)
    ):
        raise ValueError(
            "Unused pieces, trailing markers and plain spaces are not supported."
        )
    if USER_DEFINED in piece_types and trainer.get(_ALGORITHM) == BPE:
        raise ValueError("User-defined pieces are supported in unigram models only.")
    return SentencePieceModel(
        pieces,
        algorithm=trainer.get(_ALGORITHM, UNIGRAM),
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        character_map=normalizer.get(_CHARACTER_MAP, b""),
        leading_marker=bool(normalizer.get(_LEADING_MARKER, True)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
    )


def build_tokenizer(model: SentencePieceModel) -> Tokenizer:
    """Build a tokenizer that produces the model's token ids. Special token names in the input are ordinary text."""
    tokenizer = Tokenizer(
        _build_unigram(model) if model.algorithm == UNIGRAM else _build_bpe(model)
    )
    normalizer_steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeeze_spaces:
        normalizer_steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
        )
    if model.leading_marker:
        normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(
        [*normalizer_steps, normalizers.Replace(" ", SPACE_MARKER)]
    )
    marker_decoders = [
        decoders.Strip(SPACE_MARKER, left=int(model.leading_marker)),
        decoders.Metaspace(SPACE_MARKER, "never"),
    ]
    tokenizer.decoder = decoders.Sequence(
        [decoders.ByteFallback(), decoders.Fuse(), *marker_decoders]
    )
    return tokenizer


def _token_name(piece: Piece) -> str:
    """Return a piece's token name. Unknown and control names contain a space, so they never match normalised text."""
    return {UNKNOWN: _UNKNOWN_TEXT, CONTROL: f" {piece.text}"}.get(
        piece.kind, piece.text
    )


def _build_unigram(model: SentencePieceModel) -> models.Unigram:
    normal_scores = [
        0.0,
        *(piece.score for piece in model.pieces if piece.kind == NORMAL),
    ]
    min_score = min(normal_scores)
    max_score = max(normal_scores)

    def score_piece(piece: Piece) -> float:
        """Score a byte piece below any other segmentation of its name, and a user-defined piece above any other."""
        if piece.kind == BYTE:
            return len(piece.text) * (min_score - 1)
        return (
            len(piece.text.encode()) * max_score - 0.1
            if piece.kind == USER_DEFINED
            else piece.score
        )

    vocab = [(_token_name(piece), score_piece(piece)) for piece in model.pieces]
    return models.Unigram(
        vocab,
        [piece.kind for piece in model.pieces].index(UNKNOWN),
        model.byte_fallback,
    )


def _build_bpe(model: SentencePieceModel) -> models.BPE:
    """Build a BPE model that merges any two pieces whose concatenation is also a piece, highest score first.

    SentencePiece breaks ties by position, from the left. Ranking longer left halves first has the same effect.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
    vocab = {
        _token_name(piece): token_id for token_id, piece in enumerate(model.pieces)
    }
    return models.BPE(
        vocab,
        merges,
        unk_token=_UNKNOWN_TEXT,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("The model file is damaged.")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The model file is damaged.")

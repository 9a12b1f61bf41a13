"""SentencePiece encoding and decoding of a corpus using the ``tokenizers`` library. Neither requires a shuffle."""

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from airshed.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    slice_by_size,
)
from airshed.llm.frames import broadcast_by_value, with_text_columns
from airshed.llm.piece_model import (
    CONTROL,
    SPACE_MARKER,
    UNKNOWN,
    build_tokenizer,
    parse_model,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# Cap the model size because the codec is broadcast. The largest public vocabularies are only a few megabytes.
_MAX_MODEL_BYTES = 2**26
# Keep batches small: ``tokenizers`` uses a few hundred bytes of memory per input byte.
_BATCH_BYTES, _PASSAGE_CHARACTERS = 2**17, 2**10
_WORD_SEPARATOR_RE = re.compile(r"(?<=\w) (?=\w)")
_EDGE_CASE_TEXTS = [
    "",
    "tab\tand\r\nbreaks\n",
    "<s></s><unk><0x41>",
    "naïve Ｚ ﬁ 中文 ไทย 𝄞 🙂",
    f"a{SPACE_MARKER}b",
    "3.14159",
]


class SentencePieceCodec:
    """Encodes texts to token ids and decodes them back using a SentencePiece model.

    ``model_path`` is read on the driver and defaults to ``DEFAULT_MODEL`` in the directory given by the
    ``TOKENIZER_DIR`` environment variable. Raises ``ValueError`` unless the rebuilt tokenizer matches SentencePiece
    on every vocabulary piece, on runs of spaces and on a set of edge cases. Each Python worker's thread count is
    fixed by the ``threads`` setting of the first codec it uses.
    """

    def __init__(self, model_path: str | None = None, threads: int = 2):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if path.stat().st_size > _MAX_MODEL_BYTES:
            raise ValueError(f"{path} is too large to be a SentencePiece model.")
        self.content = path.read_bytes()
        self.threads = threads
        self.version = f"{path.stem}@{hashlib.sha256(self.content).hexdigest()[:8]}"
        model = parse_model(self.content)
        self.tokenizer = build_tokenizer(model)
        self.may_cut = model.words_are_independent()
        self.kinds = np.array([piece.kind for piece in model.pieces], np.int8)
        whitespace_texts = [
            f"{' ' * n_spaces}a{' ' * n_spaces}b{' ' * n_spaces}"
            for n_spaces in range(1, 40)
        ]
        validation_texts = pa.array(
            [
                *_EDGE_CASE_TEXTS,
                *whitespace_texts,
                *(piece.text.replace(SPACE_MARKER, " ") for piece in model.pieces),
            ]
        )
        if mismatches := validation_texts.filter(
            pc.invert(self.agrees(validation_texts, self.encode(validation_texts)))
        ).to_pylist():
            raise ValueError(
                f"The rebuilt tokenizer and SentencePiece differ on {mismatches[0]!r}."
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        passages_by_text = [
            list(self._passages(text)) for text in texts.fill_null("").to_pylist()
        ]
        passages = list(chain.from_iterable(passages_by_text))
        ids = [np.empty(0, np.int32)]
        lengths = []
        for batch_slice in slice_by_size(list(map(len, passages)), _BATCH_BYTES):
            batch_ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    passages[batch_slice], add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
            lengths += map(len, batch_ids)
        return list_array(
            np.concatenate(ids),
            lengths_to_offsets(lengths)[
                lengths_to_offsets(list(map(len, passages_by_text)))
            ],
            texts.is_null(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        unknown_id = np.argmax(self.kinds == UNKNOWN)
        texts = []
        for batch_slice in slice_by_size(lengths, _BATCH_BYTES):
            ids = id_lists[batch_slice].flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self.kinds)), ids, unknown_id)
            non_control_mask = self.kinds[ids] != CONTROL
            batch_ids = _to_python_lists(
                ids[non_control_mask],
                lengths_to_offsets(non_control_mask)[
                    lengths_to_offsets(lengths[batch_slice])
                ],
            )
            texts += self.tokenizer.decode_batch(batch_ids, skip_special_tokens=False)
        return pc.if_else(id_lists.is_null(), None, pa.array(texts, pa.string()))

    def agrees(self, texts: pa.Array, id_lists: pa.Array) -> pa.Array:
        """Return whether each text's ids match those from the reference SentencePiece implementation."""
        reference = SentencePieceProcessor(
            model_proto=self.content, num_threads=self.threads
        )
        expected = reference.encode(texts.fill_null("").to_pylist())
        return pa.array(
            [
                a == b
                for a, b in zip(expected, _to_python_lists(*flatten_lists(id_lists)))
            ],
            pa.bool_(),
        )

    def _passages(self, text: str) -> Iterator[str]:
        """Split a long text without changing its token ids, to limit memory use and keep all threads busy."""
        start = 0
        while self.may_cut and (
            separator := _WORD_SEPARATOR_RE.search(text, start + _PASSAGE_CHARACTERS)
        ):
            yield text[start : separator.start()]
            start = separator.end()
        yield text[start:]


def encode_texts(
    docs: DataFrame, codec: SentencePieceCodec, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, with no truncation and no BOS or EOS tokens.

    An empty text gets an empty list. A null text gets null ids and 0 tokens. If ``round_trip`` is set, the ids are
    also decoded and a ``round_trip`` column indicates whether the result equals the input. It is false if the model
    normalises the text or the text contains the space marker, and true for a null text.

    Duplicate rows get identical results. Other columns are preserved unless an output column has the same name.
    Empty input produces empty output.
    """
    broadcast_codec = broadcast_by_value(docs.sparkSession, codec)

    def encode(texts):
        id_lists = broadcast_codec.value.encode(texts)
        columns = [id_lists, pc.list_value_length(id_lists).fill_null(0)]
        if round_trip:
            columns.append(
                pc.equal(broadcast_codec.value.decode(id_lists), texts).fill_null(True)
            )
        return columns

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if round_trip else ""
    )
    return with_text_columns(docs, encode, schema)


def decode_ids(df: DataFrame, codec: SentencePieceCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, which is null where ``token_ids`` is null.

    Control tokens are skipped. Null and out-of-vocabulary ids are treated as the unknown token. If a run of byte
    tokens is not valid UTF-8, each token in it decodes to U+FFFD.
    """
    broadcast_codec = broadcast_by_value(df.sparkSession, codec)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(id_lists)

    return df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def check_parity(docs: DataFrame, codec: SentencePieceCodec) -> DataFrame:
    """Add ``parity``: whether the codec's ids match SentencePiece's for the full text. True for a null text."""
    broadcast_codec = broadcast_by_value(docs.sparkSession, codec)

    def compare(texts):
        return [
            broadcast_codec.value.agrees(texts, broadcast_codec.value.encode(texts))
        ]

    return with_text_columns(docs, compare, "parity boolean")


def _to_python_lists(values: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [values[start:end].tolist() for start, end in pairwise(offsets)]

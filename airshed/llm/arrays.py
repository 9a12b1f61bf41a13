"""NumPy and Arrow helpers for processing batches of texts and their words on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Bytes of text a task processes at a time. Bounds the size of its temporary arrays.
SLICE_BYTES = 2**21

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(run_start_mask(*columns).nonzero()[0], len(columns[0]))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes`` sum to at most ``max_size``, excluding each slice's last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // max_size).tolist()
        )
    )


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of roughly ``target_bytes`` each, without splitting any individual text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly ``target_bytes`` of ``text``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], target_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that consecutive rows with the same ``key`` stay in the same batch."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch[:last_group_start]
        carryover = [batch[last_group_start:]]
    yield from carryover


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a ``data`` buffer and ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


class Words(NamedTuple):
    """Tokenized texts, stored as each word's byte range in ``data`` and the index of each text's first word."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[: len(self.inside)][self.inside], lengths_to_offsets(self.lengths)
        )

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to eight bytes at each of ``starts`` into a little-endian 64-bit integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over its full length."""
        hashes = mix64(
            mix64(self.packed(self.starts, self.lengths))
            + self.lengths.astype(np.uint64)
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = long_words.repeat(extra_chunks)
        offset = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_hashes = mix64(
            self.packed(self.starts[word_idx] + offset, self.lengths[word_idx] - offset)
            ^ mix64(offset)
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(chunk_hashes, lengths_to_offsets(extra_chunks)[:-1])
        )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Lowercase ASCII letters and tokenize each text into maximal runs of bytes not in ``separators``."""
    data, offsets = to_utf8_buffers(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_bytes = np.flatnonzero(in_word & ~continues_word[1:])
    padded = np.frombuffer(lowercased + bytes(8), np.uint8)
    return Words(
        padded,
        in_word,
        starts,
        last_bytes - starts + 1,
        np.searchsorted(starts, offsets),
    )


def build_shingle_sets(
    words: Words, width: int, hashes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the offset of each set.

    A shorter text yields one shingle, or none if it has no words. Pass ``hashes`` to reuse precomputed word hashes.
    """
    hashes = words.hashes() if hashes is None else hashes
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = words.offsets[1:].repeat(shingle_counts)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingle_hashes = mix64(
            shingle_hashes
            + hashes.take(starts + step, mode="clip") * (starts + step < ends)
        )
    return distinct_per_run(shingle_hashes, lengths_to_offsets(shingle_counts))


def distinct_per_run(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run in place and return the deduplicated values with their new offsets."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct_idx = np.flatnonzero(
        run_start_mask(values, offsets_to_parent_indices(offsets))
    )
    return values[distinct_idx], np.searchsorted(distinct_idx, offsets)

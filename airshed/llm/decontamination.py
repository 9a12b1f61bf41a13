"""Benchmark contamination detection using word-level Wu-Manber search.

See Wu and Manber, "A fast algorithm for multi-pattern searching", 1994. The patterns are split into shards by byte
size and broadcast to the executors, so the corpus is never shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from airshed.llm.arrays import (
    ASCII_SEPARATORS,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from airshed.llm.frames import broadcast_by_value, temp_column_name, with_text_columns
from airshed.runtime import checkpoint

_BLOCK_WORDS = 2
# Words per stripe. Each stripe has its own cursor, and all cursors advance in one vectorized step.
_STRIPE_WORDS = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``benchmark`` items (columns ``item_id, text``).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Every n-gram of
    ``window_words`` words in an item is a pattern, and a shorter item is a single pattern. Adds the columns ``n_words``,
    ``hit_words`` (ascending zero-based positions of the words covered by any match), ``item_ids`` (ids of the
    matching items, as sorted strings) and ``contaminated``.

    Null or empty texts have no words, in either input. Long texts are not truncated. Item ids are deduplicated, and
    an item with a null id contributes to ``hit_words`` but not to ``item_ids``. The corpus is scanned once per roughly
    ``shard_bytes`` of benchmark text, which bounds the in-memory index size and does not affect the result.
    Duplicate rows get identical results, other columns pass through unless overwritten by a new column of the same
    name, and empty input produces empty output.
    """
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), "text"
    ).distinct()
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes
        ),
    )
    item_shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
    result = _search_benchmark_index(docs, items.filter(item_shard == 0), window_words)
    for shard in range(1, num_shards):
        previous_col, array_cols = temp_column_name(), ("hit_words", "item_ids")
        result = checkpoint(result.withColumn(previous_col, struct(*array_cols)))
        result = _search_benchmark_index(
            result, items.filter(item_shard == shard), window_words
        )
        merged_cols = {
            name: sort_array(array_union(name, col(previous_col)[name]))
            for name in array_cols
        }
        result = result.withColumns(merged_cols).drop(previous_col)
    return result.withColumn("contaminated", size("hit_words") > 0)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that contain no ``benchmark`` n-gram, unchanged. Rows with null text are kept."""
    wrapped = docs.select("text", struct("*").alias("document"))
    return (
        find_contamination(wrapped, benchmark, window_words)
        .filter("NOT contaminated")
        .select("document.*")
    )


def _search_benchmark_index(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    index = broadcast_by_value(
        docs.sparkSession, BenchmarkIndex(items.toArrow(), window_words)
    )
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return with_text_columns(docs, lambda texts: index.value.search(texts), schema)


class WuManber:
    """Multi-pattern matcher for integer sequences. ``patterns`` holds one distinct, equal-length pattern per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_WORDS, self.length)
        # Shift table: how far a window ending in a given block can advance without skipping a match.
        table_size = 1 << (32 * len(patterns)).bit_length()
        self.shifts = np.full(
            table_size, self.length - self.block + 1, np.min_scalar_type(self.length)
        )
        for end in range(self.block, self.length + 1):
            self.shifts[self._hash(patterns[:, end - self.block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(symbols, self.length)
        starts = self._unskippable(windows[:, -self.block :])
        keys = self._bucket_keys(windows[starts])
        key_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - key_starts
        starts = starts.repeat(counts)
        candidates = self.bucketed[concat_ranges(key_starts, counts)]
        is_match = (windows[starts] == self.patterns[candidates]).all(axis=1)
        return starts[is_match], candidates[is_match]

    def _unskippable(self, last_blocks: np.ndarray) -> np.ndarray:
        cursors = np.arange(0, len(last_blocks), _STRIPE_WORDS)
        stripe_ends = np.minimum(cursors + _STRIPE_WORDS, len(last_blocks))
        candidate_starts = []
        while len(cursors):
            shifts = self.shifts[self._hash(last_blocks[cursors])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stripe_ends
            cursors = cursors[is_active]
            stripe_ends = stripe_ends[is_active]
        return np.concatenate(candidate_starts)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Build keys that bucket by last-block hash, then sort by prefix hash so lookups in large buckets stay fast."""
        return self._hash(windows[:, -self.block :]) * len(self.shifts) + self._hash(
            windows[:, : -self.block]
        )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for column in blocks.T:
            hashes = mix64(hashes + column.astype(np.uint64))
        return (hashes & np.uint64(len(self.shifts) - 1)).astype(np.int64)


class BenchmarkIndex:
    """Index of benchmark n-grams, with one matcher per pattern length so short items do not reduce others' shifts."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_codes = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        )
        words = split_words(items["text"].combine_chunks(), ASCII_SEPARATORS)
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy()
        word_counts = np.diff(words.offsets)
        pattern_lengths = np.minimum(word_counts, window_words)
        self.searches = []
        for length in np.unique(pattern_lengths[pattern_lengths > 0]).tolist():
            item_rows = np.flatnonzero(pattern_lengths == length)
            window_counts = word_counts[item_rows] - length + 1
            windows = sliding_window_view(symbols, length)[
                concat_ranges(words.offsets[item_rows], window_counts)
            ]
            patterns, pattern_idx = np.unique(windows, axis=0, return_inverse=True)
            item_idx = item_codes[item_rows].repeat(window_counts)
            pattern_idx, item_idx = _distinct_pairs(
                pattern_idx[item_idx >= 0], item_idx[item_idx >= 0]
            )
            self.searches.append(
                (
                    WuManber(patterns),
                    item_idx,
                    lengths_to_offsets(
                        np.bincount(pattern_idx, minlength=len(patterns))
                    ),
                )
            )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = split_words(texts, ASCII_SEPARATORS)
        symbols = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        hit_mask = np.zeros(len(symbols), bool)
        text_item_pairs = [np.empty((2, 0), np.int64)]
        for matcher, items, item_offsets in self.searches:
            starts, patterns = matcher.find(symbols)
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            within_text = starts + matcher.length <= words.offsets[text_idx + 1]
            hit_mask[starts[within_text, None] + np.arange(matcher.length)] = True
            text_idx, patterns = _distinct_pairs(
                text_idx[within_text], patterns[within_text]
            )
            counts = item_offsets[patterns + 1] - item_offsets[patterns]
            text_item_pairs.append(
                np.stack(
                    [
                        text_idx.repeat(counts),
                        items[concat_ranges(item_offsets[patterns], counts)],
                    ]
                )
            )
        text_idx, item_idx = _distinct_pairs(*np.hstack(text_item_pairs))
        hit_positions = np.flatnonzero(hit_mask)
        hit_offsets = np.searchsorted(hit_positions, words.offsets)
        return (
            np.diff(words.offsets),
            list_array(
                hit_positions - words.offsets[:-1].repeat(np.diff(hit_offsets)),
                hit_offsets,
            ),
            list_array(
                self.item_ids.take(item_idx),
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            ),
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) << 32 | second), 1 << 32)

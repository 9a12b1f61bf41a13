"""Exact substring deduplication: removes every long byte sequence that occurs more than once in a corpus.

No corpus-wide suffix array is built. Each byte window is assigned an anchor (a minimizer: the lowest hash of its
n-grams), so identical windows have the same anchor. Consecutive windows with the same anchor form a chunk, identified
by its digest in the ``piece`` column. Only the distinct chunks of repeated anchors are shuffled, and one suffix array
per anchor finds their repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    struct,
    substr,
    zip_with,
)
from xxhash import xxh3_128_digest

from airshed.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
    concat_ranges,
    run_offsets,
    split_batches,
    to_utf8_buffers,
    rebatch_by_key,
)
from airshed.llm.frames import (
    join_on_row_key,
    bind_once,
    map_batches,
    merge_spans,
    row_key,
    sparse_join,
)
from airshed.llm.passages import shared_passages
from airshed.llm.suffix_array import build_suffix_arrays
from airshed.runtime import checkpoint, broadcast_if_small, repartition_across_cluster

_HASHED_AT_ONCE, _SORTED_AT_ONCE = 2**17, 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_bytes: int = 400,
    max_pieces: int = 64,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a window of ``window_bytes`` bytes that also occurs elsewhere in the corpus.

    Texts are processed in full as UTF-8. Windows never span texts, but may overlap and may repeat within one text.
    All occurrences are removed, including the first. Adds ``removed_spans`` (maximal ``start, end`` byte ranges),
    ``kept_bytes`` and ``kept_text``, in which partially removed characters become U+FFFD.

    A duplicated passage of many short words may be shorter than one window, in which case it is not removed. If
    ``passage_words`` is set, an extra ``shared_passages`` column lists the maximal ``start, end`` word ranges covered
    by sequences of that many words that also occur in another row, whether or not they were removed. Words are split
    on whitespace, and only A to Z are lowercased.

    A null text is treated as empty. Identical rows count as duplicates of each other, and ``doc_id`` may be null or
    non-unique. Each suffix array holds at most ``max_pieces`` chunks. For anchors with more, windows are matched
    across the cluster by 128-bit digest, so this limit does not affect the result. Other columns are preserved unless
    an output column has the same name. Empty input produces empty output.
    """
    texts = docs.select(
        row_key().alias("row"), col("text").cast("binary").alias("text")
    )
    chunk_locations = _locate_candidate_chunks(texts, window_bytes)
    chunk_repeats = broadcast_if_small(
        _find_repeats_by_chunk(texts, chunk_locations, window_bytes, max_pieces)
    )
    row_repeats = chunk_locations.join(chunk_repeats, "piece").select(
        "row", col("start").alias("origin"), inline("repeats")
    )
    # Deduplicate first: identical rows share a row key and would otherwise skew a single window partition.
    spans = row_repeats.selectExpr(
        "row", "origin + start AS start", "origin + end AS end"
    ).distinct()
    spans_by_row = merge_spans(spans, "row", "removed_spans")
    if passage_words is not None:
        spans_by_row = spans_by_row.join(
            shared_passages(texts, passage_words), "row", "full"
        )
    annotated = join_on_row_key(docs, spans_by_row).withColumns(
        {name: coalesce(name, array()) for name in spans_by_row.columns[1:]}
    )

    def extract_remaining_segments(content):
        starts = array_prepend(col("removed_spans.end"), 0)
        ends = array_append(col("removed_spans.start"), length(content))
        return zip_with(
            starts,
            ends,
            lambda start, end: substr(content, start + 1, end - start).cast("string"),
        )

    remaining_text = concat_ws(
        "",
        bind_once(coalesce("text", lit("")).cast("binary"), extract_remaining_segments),
    )
    annotated = annotated.withColumn("kept_bytes", remaining_text.cast("binary"))
    return annotated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _locate_candidate_chunks(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return the locations of chunks whose anchor occurs more than once. No other chunk can contain a repeat."""

    def split_into_chunks(batches):
        for batch in split_batches(batches, _HASHED_AT_ONCE):
            data, offsets = to_utf8_buffers(batch["text"])
            if np.diff(offsets).max() >= window_bytes:
                starts, lengths, anchors, is_repeated = _split_chunks(
                    data, offsets, window_bytes
                )
                row_indices = np.searchsorted(offsets, starts, "right") - 1
                digests = _compute_digests(data, starts, starts + lengths)
                yield batch["row"].take(row_indices), starts - offsets[
                    row_indices
                ], lengths, anchors, is_repeated, digests

    schema = f"row {dict(texts.dtypes)['row']}, start int, length int, anchor long, recurs boolean, piece binary"
    chunk_locations = checkpoint(map_batches(texts, split_into_chunks, schema))
    repeated_anchors = (
        chunk_locations.groupBy("anchor")
        .agg(expr("count(*) > 1 OR bool_or(recurs) AS shared"))
        .filter("shared")
    )
    return checkpoint(
        chunk_locations.drop("recurs").join(
            broadcast_if_small(repeated_anchors.select("anchor")), "anchor"
        )
    )


def _split_chunks(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each chunk's start, length and anchor, and whether the anchor occurs more than once in this batch."""
    ngram_size = 1 << max(1, window_bytes // 3).bit_length() - 1
    ngrams_per_window = window_bytes - ngram_size + 1
    hashes = _ngram_hashes(data, ngram_size)
    rolling_min, rolling_width = hashes, 1
    while step := min(rolling_width, ngrams_per_window - rolling_width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        rolling_width = rolling_width + step

    # A run of windows ends at an anchor change or a text boundary. Periodic text produces long runs, which are split.
    boundaries = np.unique(
        np.concatenate(
            [run_offsets(rolling_min), offsets, offsets - window_bytes + 1]
        ).clip(0, len(rolling_min))
    )
    fits_in_text = (
        boundaries[:-1] + window_bytes
        <= offsets[np.searchsorted(offsets, boundaries[:-1], "right")]
    )
    starts = boundaries[:-1][fits_in_text]
    ends = boundaries[1:][fits_in_text]
    chunks_per_run = -((starts - ends) // ngrams_per_window)
    starts = starts.repeat(chunks_per_run) + ngrams_per_window * concat_ranges(
        np.zeros_like(chunks_per_run), chunks_per_run
    )
    lengths = (
        np.minimum(ends.repeat(chunks_per_run) - starts, ngrams_per_window)
        + window_bytes
        - 1
    )

    anchors = rolling_min[starts]
    anchor_prefilter = np.zeros(2**16, bool)
    anchor_prefilter[anchors.astype(np.uint16)] = True
    unique_hashes, counts = np.unique(
        hashes[anchor_prefilter[hashes.astype(np.uint16)]], return_counts=True
    )
    return (
        starts,
        lengths,
        anchors.view(np.int64),
        counts[np.searchsorted(unique_hashes, anchors)] > 1,
    )


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram starting at each position. ``ngram_size`` must be a power of two."""
    width = min(ngram_size, 8)
    hashes = mix64(np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)))
    while width < ngram_size:
        hashes = (
            hashes[:-width] * (_HASH_MULTIPLIER + np.uint64(2 * width)) + hashes[width:]
        )
        width = 2 * width
    return hashes


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [
            xxh3_128_digest(content[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )


def _find_repeats_by_chunk(
    texts: DataFrame, chunk_locations: DataFrame, window_bytes: int, max_chunks: int
) -> DataFrame:
    """Return the ``repeats`` spans of each distinct chunk that has any. A duplicated chunk is one full-length span."""
    representative = F.min(struct("row", "start", "length")).alias("example")
    chunks = checkpoint(
        chunk_locations.groupBy("anchor", "piece").agg(
            count("*").alias("copies"), representative
        )
    )
    anchor_stats = chunks.groupBy("anchor").agg(
        count("*").alias("n_pieces"), F.min("copies").alias("fewest")
    )
    unresolved_chunks = chunks.join(
        broadcast_if_small(anchor_stats.filter("fewest = 1").drop("fewest")), "anchor"
    )
    contents = checkpoint(
        _extract_chunk_contents(
            texts, unresolved_chunks.select("example.*", "anchor", "piece", "n_pieces")
        )
    )
    is_hot_anchor = col("n_pieces") > max_chunks
    matched_spans = _find_repeats_by_suffix_array(
        contents.filter(~is_hot_anchor), window_bytes
    ).unionByName(_find_repeats_by_digest(contents.filter(is_hot_anchor), window_bytes))
    full_chunk_spans = chunks.filter("copies > 1").selectExpr(
        "piece", "0 AS start", "example.length AS end"
    )
    return merge_spans(matched_spans.unionByName(full_chunk_spans), "piece", "repeats")


def _extract_chunk_contents(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each chunk from its text. A text is shuffled at most once, and only if one of its chunks is needed."""
    # Cast the key to a string: with a struct key, Spark would reshuffle at every step.
    join_key = col("row").cast("string").alias("row")
    chunks_by_row = checkpoint(
        chunks.groupBy(join_key).agg(
            collect_list(struct(*chunks.drop("row").columns)).alias("cuts")
        )
    )
    source_texts = sparse_join(
        texts.select(join_key, "text"), col("row"), chunks_by_row.select("row")
    ).dropDuplicates(["row"])
    exploded = source_texts.join(chunks_by_row.hint("merge"), "row").select(
        "text", inline("cuts")
    )
    return exploded.selectExpr(
        "anchor", "piece", "n_pieces", "substr(text, start + 1, length) AS text"
    )


def _find_repeats_by_suffix_array(contents: DataFrame, window_bytes: int) -> DataFrame:
    def match_in_suffix_arrays(batches):
        for batch in rebatch_by_key(batches, "anchor"):
            trimmed = pa.concat_batches(
                [
                    _trim_chunks(sub_batch, window_bytes)
                    for sub_batch in _split_batch_by_anchor(batch, _HASHED_AT_ONCE)
                ]
            )
            for sub_batch in _split_batch_by_anchor(trimmed, _SORTED_AT_ONCE):
                yield from _find_adjacent_suffix_matches(sub_batch, window_bytes)

    # Sort by chunk count so that suffix arrays built in the same batch are similar in size and finish together.
    partitioned = repartition_across_cluster(contents, "anchor").sortWithinPartitions(
        "n_pieces", "anchor"
    )
    return map_batches(
        partitioned, match_in_suffix_arrays, "piece binary, start int, end int"
    )


def _split_batch_by_anchor(
    batch: pa.RecordBatch, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of text, keeping all rows of an anchor in the same slice."""
    group_offsets = run_offsets(batch["anchor"].to_numpy())
    for group_slice in slice_by_size(
        np.diff(to_utf8_buffers(batch["text"])[1][group_offsets]), target_bytes
    ):
        yield batch[group_offsets[group_slice.start] : group_offsets[group_slice.stop]]


def _trim_chunks(batch: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Trim chunks to the segments that could contain a repeat, with each segment's offset in its chunk as ``origin``.

    A repeated window cannot contain an n-gram that occurs only once for its anchor. N-grams are sampled by hash, so
    every occurrence of a sampled n-gram is counted, and skipping the others only makes the segments longer.
    """
    data, offsets = to_utf8_buffers(batch["text"])
    ngram_size = 1 << min(window_bytes, 16).bit_length() - 1
    hashes = _ngram_hashes(data, ngram_size)
    sampled_starts = np.flatnonzero(hashes < 2**61)
    row_indices = np.searchsorted(offsets, sampled_starts, "right") - 1
    keys = (
        hashes[sampled_starts].view(np.int64) + batch["anchor"].to_numpy()[row_indices]
    )
    _, key_indices, counts = np.unique(keys, return_inverse=True, return_counts=True)
    singleton_starts = sampled_starts[
        (counts[key_indices] == 1)
        & (sampled_starts + ngram_size <= offsets[row_indices + 1])
    ]
    starts = np.sort(np.append(offsets[:-1], singleton_starts + 1))
    ends = np.sort(np.append(offsets[1:], singleton_starts + ngram_size - 1))
    is_long_enough = ends - starts >= window_bytes
    starts, lengths = starts[is_long_enough], (ends - starts)[is_long_enough]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    text = binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    columns = [
        *batch.select(["anchor", "piece"]).take(row_indices).columns,
        starts - offsets[row_indices],
        text,
    ]
    return pa.record_batch(columns, ["anchor", "piece", "origin", "text"])


def _find_adjacent_suffix_matches(
    batch: pa.RecordBatch, window_bytes: int
) -> Iterator[tuple]:
    """Yield the spans covered by repeated windows.

    Once suffixes shorter than a window are dropped, identical windows are adjacent in the suffix array.
    """
    data, offsets = to_utf8_buffers(batch["text"])
    suffix_array = build_suffix_arrays(
        data, offsets[run_offsets(batch["anchor"].to_numpy())]
    )
    row_indices = offsets_to_parent_indices(offsets)
    suffix_array = suffix_array[
        suffix_array + window_bytes <= offsets[1:][row_indices[suffix_array]]
    ]
    windows = sliding_window_view(data, window_bytes)
    is_repeated = np.zeros(len(data), bool)
    for block_start in range(0, len(suffix_array), 2**12):
        positions = suffix_array[block_start : block_start + 2**12 + 1]
        block_windows = windows[positions]
        matches_next = (block_windows[1:] == block_windows[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True
    starts = np.flatnonzero(is_repeated)
    run_boundaries = run_offsets(starts - np.arange(len(starts)), row_indices[starts])
    first_starts = starts[run_boundaries[:-1]]
    last_starts = starts[run_boundaries[1:] - 1]
    shifts = (batch["origin"].to_numpy() - offsets[:-1])[row_indices[first_starts]]
    yield batch["piece"].take(
        row_indices[first_starts]
    ), first_starts + shifts, last_starts + window_bytes + shifts


def _find_repeats_by_digest(contents: DataFrame, window_bytes: int) -> DataFrame:
    def hash_windows(batches):
        for batch in split_batches(batches, _HASHED_AT_ONCE):
            data, offsets = to_utf8_buffers(batch["text"])
            window_counts = np.diff(offsets) - window_bytes + 1
            starts = concat_ranges(offsets[:-1], window_counts)
            row_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
            yield batch["piece"].take(row_indices), starts - offsets[
                row_indices
            ], _compute_digests(data, starts, starts + window_bytes)

    windows = checkpoint(
        map_batches(contents, hash_windows, "piece binary, start int, digest binary")
    )
    duplicate_digests = (
        windows.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return windows.join(broadcast_if_small(duplicate_digests), "digest").selectExpr(
        "piece", "start", f"start + {window_bytes} AS end"
    )

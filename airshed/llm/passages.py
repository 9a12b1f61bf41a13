"""Finds the passages that a text shares with other texts, measured in words.

Each window of words gets an anchor (a minimizer), the lowest hash of its n-grams, so equal windows have equal anchors.
Consecutive windows with the same anchor form a chunk, whose hash is the ``piece`` column. A chunk found in several
texts is shared in full, so individual windows are compared only where texts share an anchor but differ around it.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from airshed.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    split_batches,
    split_words,
)
from airshed.llm.frames import (
    prepare_shuffle_join,
    map_batches,
    merge_spans,
    sparse_join,
)
from airshed.runtime import checkpoint

_HASH_BATCH_SIZE = 2**18
_MULTIPLE_DOCS = -1


def shared_passages(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the ``shared_passages`` of each ``row`` key whose ``text`` has any, as 0-based ``start, end`` in words.

    Passages are the maximal spans covered by windows of ``window_size`` words that also occur in another row of
    ``texts``. Words, chunks and windows are compared by 64-bit hashes.
    """
    if window_size < 1:
        raise ValueError(f"A passage needs at least one word, not {window_size}.")
    occurrences = checkpoint(
        _filter_shared_keys(_locate_chunks(texts, window_size), "anchor")
    )
    source_id = (
        when(F.min("holder") == F.max("holder"), F.min("holder"))
        .otherwise(_MULTIPLE_DOCS)
        .alias("holder")
    )
    example = F.min(struct("row", "start", "length")).alias("example")
    chunks = checkpoint(occurrences.groupBy("anchor", "piece").agg(source_id, example))
    windows = _compute_window_digests(
        texts,
        _filter_shared_keys(chunks, "anchor").select("example.*", "piece", "holder"),
        window_size,
    )

    is_shared = col("holder") == _MULTIPLE_DOCS
    full_matches = chunks.filter(is_shared).selectExpr(
        "piece", "0 AS start", "example.length AS end"
    )
    partial_matches = (
        _filter_shared_keys(windows, "digest")
        .filter(~is_shared)
        .selectExpr("piece", "start", f"start + {window_size} AS end")
    )
    chunk_spans = prepare_shuffle_join(
        merge_spans(full_matches.unionByName(partial_matches), "piece", "spans")
    )
    relative_spans = occurrences.join(chunk_spans, "piece").select(
        "row", col("start").alias("origin"), inline("spans")
    )
    # Deduplicate first: duplicate rows share a key and would otherwise skew a single window partition.
    spans = relative_spans.selectExpr(
        "row", "origin + start AS start", "origin + end AS end"
    ).distinct()
    return merge_spans(spans, "row", "shared_passages")


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs with more than one distinct ``holder``."""
    shared_keys = (
        df.groupBy(key)
        .agg(expr("min(holder) < max(holder) AS contested"))
        .filter("contested")
    )
    return sparse_join(df, col(key), shared_keys.select(key))


def _locate_chunks(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the position of each chunk. ``holder`` is a unique id per text, distinct even for duplicate rows."""
    ngram_size = max(1, window_size // 3)

    def split_into_chunks(batches):
        for batch in split_batches(batches, _HASH_BATCH_SIZE):
            words = split_words(batch["text"])
            hashes, window_counts = words.hashes(), np.maximum(
                np.diff(words.offsets) - window_size + 1, 0
            )
            starts, row_indices = concat_ranges(
                words.offsets[:-1], window_counts
            ), offsets_to_parent_indices(lengths_to_offsets(window_counts))
            anchors = _rolling_reduce(
                _rolling_hashes(hashes, ngram_size),
                window_size - ngram_size + 1,
                np.minimum,
            )[starts].view(np.int64)
            chunk_offsets = run_offsets(anchors, row_indices)
            starts, row_indices, anchors = (
                column[chunk_offsets[:-1]] for column in (starts, row_indices, anchors)
            )
            lengths = np.diff(chunk_offsets) + window_size - 1
            bounds = zip(starts.tolist(), (starts + lengths).tolist())
            chunk_hashes = np.array(
                [xxh3_64_intdigest(hashes[start:end]) for start, end in bounds],
                np.uint64,
            ).view(np.int64)
            keys = batch.select(["row", "holder"]).take(row_indices)
            yield *keys.columns, starts - words.offsets[
                row_indices
            ], lengths, anchors, chunk_hashes

    schema = f"row {dict(texts.dtypes)['row']}, holder long, start int, length int, anchor long, piece long"
    return checkpoint(
        map_batches(
            texts.withColumn("holder", monotonically_increasing_id()),
            split_into_chunks,
            schema,
        )
    )


def _compute_window_digests(
    texts: DataFrame, chunks: DataFrame, window_size: int
) -> DataFrame:
    """Compute the ``digest`` of every window in ``chunks``, with its ``start`` relative to the chunk."""

    def digest_windows(batches):
        for batch in split_batches(batches, _HASH_BATCH_SIZE):
            words = split_words(batch["text"])
            starts, lengths, chunk_hashes, source_ids = (
                field.to_numpy() for field in batch["cuts"].flatten().flatten()
            )
            starts = starts + words.offsets[batch["cuts"].value_parent_indices()]
            window_counts = lengths - window_size + 1
            digests = _rolling_hashes(words.hashes(), window_size)[
                concat_ranges(starts, window_counts)
            ].view(np.int64)
            yield chunk_hashes.repeat(window_counts), source_ids.repeat(
                window_counts
            ), concat_ranges(np.zeros_like(window_counts), window_counts), digests

    chunks_by_row = chunks.groupBy("row").agg(
        collect_list(struct("start", "length", "piece", "holder")).alias("cuts")
    )
    source_texts = sparse_join(texts, col("row"), chunks_by_row).select("text", "cuts")
    return checkpoint(
        map_batches(
            source_texts,
            digest_windows,
            "piece long, holder long, start int, digest long",
        )
    )


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words."""
    return _rolling_reduce(hashes, width, lambda left, right: mix64(left) + right)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves of the last step may overlap."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values

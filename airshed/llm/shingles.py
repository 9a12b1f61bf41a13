"""Builds word shingle sets from texts and prunes texts that cannot have a near-duplicate."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, octet_length
from xxhash import xxh3_128_digest

from airshed.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    build_shingle_sets,
    split_batches,
    split_words,
)
from airshed.llm.frames import map_batches, row_key, sparse_join
from airshed.runtime import checkpoint

# Approximate amount of text whose shingles a task counts at a time.
_TEXT_BYTES_PER_BUCKET = 2**24
_MULTIPLE_OWNERS = 0
_PACKED_PAIRS_SCHEMA = (
    "bucket int, keys array<long>, values array<long>, of_sizes boolean"
)


class SimilarityConfig(NamedTuple):
    """Two texts are similar if the Jaccard index of their word shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80


def compute_shingle_profiles(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``row`` key, unique ``number``, ``n_shingles``, shingle ``digest`` (if any) and ``shingles``.

    ``shingles`` holds 64-bit hashes. It is left empty when so many shingles are unique to a text that it can only
    match its exact duplicates. This applies to most texts, so their sets are never stored.
    """
    if config.shingle_words < 1 or not 0 < config.percent <= 100:
        raise ValueError(
            f"{config} needs at least one word and a percentage from 1 to 100."
        )
    texts = docs.select(row_key().alias("row"), "text").withColumn(
        "owner", col("row.text_hash")
    )

    def build_profiles(batches):
        for batch in split_batches(batches):
            keys, offsets = build_shingle_sets(
                split_words(batch["text"]), config.shingle_words
            )
            sizes = np.diff(offsets)
            digests = [
                xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in np.split(keys, offsets[1:-1])
            ]
            is_candidate = batch["hopeful"].is_valid().to_numpy(zero_copy_only=False)
            sets = list_array(
                keys[is_candidate.repeat(sizes)].view(np.int64),
                lengths_to_offsets(sizes * is_candidate),
            )
            yield batch["row"], sizes, pa.array(digests, pa.binary()), sets

    candidates = _find_candidate_owners(texts, config).withColumn("hopeful", lit(True))
    flagged = sparse_join(texts, col("owner"), candidates, "left")
    schema = f"row {dict(texts.dtypes)['row']}, n_shingles long, digest binary, shingles array<long>"
    return checkpoint(
        map_batches(flagged, build_profiles, schema).withColumn(
            "number", monotonically_increasing_id()
        )
    )


def _find_candidate_owners(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``owner`` of each text that is not ruled out by its count of shingles found in no other text.

    A lower bound on that count is enough, so only part of the hash range is sampled: a little over twice the fraction
    by which similar texts may differ. Shingles are shuffled as arrays and deduplicated within each batch.
    """
    sample_fraction = min(1.0, 0.02 + 2.1 * (1 - config.percent / 100))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, text_bytes // _TEXT_BYTES_PER_BUCKET)

    def bucket_shingles(batches):
        for batch in split_batches(batches):
            keys, offsets = build_shingle_sets(
                split_words(batch["text"]), config.shingle_words
            )
            sampled = np.flatnonzero(keys >> 32 < sample_fraction * 2**32)
            owners = batch["owner"].to_numpy()
            yield _pack_pairs(
                *_deduplicate_by_key(owners, np.diff(offsets)),
                num_buckets,
                of_sizes=True,
            ).columns
            keys, owners = _owner_by_key(
                keys[sampled].view(np.int64),
                owners[offsets_to_parent_indices(offsets)[sampled]],
            )
            yield _pack_pairs(keys, owners, num_buckets).columns

    def count_unique_shingles(bucket: pa.Table) -> pa.Table:
        _, owners = _owner_by_key(*_unpack_pairs(bucket))
        unique_counts = _pack_pairs(
            *np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True),
            num_buckets,
        )
        sizes = _pack_pairs(
            *_deduplicate_by_key(*_unpack_pairs(bucket, of_sizes=True)),
            num_buckets,
            of_sizes=True,
        )
        return pa.Table.from_batches([unique_counts, sizes])

    def filter_candidates(bucket: pa.Table) -> pa.Table:
        owners, sizes = _deduplicate_by_key(*_unpack_pairs(bucket, of_sizes=True))
        counted_owners, counts = _unpack_pairs(bucket)
        unique_counts = np.bincount(
            np.searchsorted(owners, counted_owners), counts, len(owners)
        )
        return pa.table(
            {
                "owner": owners[
                    (sizes > 0)
                    & (100 * (sizes - unique_counts) >= config.percent * sizes)
                ]
            }
        )

    def group_by_bucket(packed: DataFrame):
        return packed.repartitionById(num_buckets, "bucket").groupBy("bucket")

    counts = group_by_bucket(
        map_batches(texts.drop("row"), bucket_shingles, _PACKED_PAIRS_SCHEMA)
    ).applyInArrow(count_unique_shingles, _PACKED_PAIRS_SCHEMA)
    return group_by_bucket(counts).applyInArrow(filter_candidates, "owner long")


def _pack_pairs(
    keys: np.ndarray, values: np.ndarray, num_buckets: int, of_sizes: bool = False
) -> pa.RecordBatch:
    """Pack key-value pairs into one row of two arrays per key bucket, sorted by value for better compression.

    Rows flagged ``of_sizes`` map owners to their set sizes. Including them in the shuffle saves a pass over the texts.
    """
    order = np.lexsort((values, keys % num_buckets))
    keys = keys[order]
    values = values[order].astype(np.int64, copy=False)
    offsets = run_offsets(keys % num_buckets)
    columns = [
        np.int32(keys[offsets[:-1]] % num_buckets),
        list_array(keys, offsets),
        list_array(values, offsets),
    ]
    return pa.record_batch(
        [*columns, np.full(len(offsets) - 1, of_sizes)],
        ["bucket", "keys", "values", "of_sizes"],
    )


def _unpack_pairs(packed: pa.Table, of_sizes: bool = False) -> list[np.ndarray]:
    selected = packed.filter(pc.equal(packed["of_sizes"], of_sizes))
    return [
        flatten_lists(selected[name].combine_chunks())[0] for name in ("keys", "values")
    ]


def _deduplicate_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distinct_keys, first_indices = np.unique(keys, return_index=True)
    return distinct_keys, values[first_indices]


def _owner_by_key(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    run_starts = run_offsets(keys)[:-1]
    has_single_owner = np.minimum.reduceat(owners, run_starts) == np.maximum.reduceat(
        owners, run_starts
    )
    return keys[run_starts], np.where(
        has_single_owner, owners[run_starts], _MULTIPLE_OWNERS
    )

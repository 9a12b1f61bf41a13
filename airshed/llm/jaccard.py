"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Each shingle set is a point in an R-tree of count vectors, and the candidate pairs from the tree are verified.
A single tree over all sets would need too many comparisons, so there is one per block: the sets that have a given
shingle in their prefix of rarest shingles. Similar sets always share a block (Bayardo et al., "Scaling up all pairs
similarity search", 2007). Large blocks are split into tiles of bounded size.

Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle size
is a single shingle, and a null or empty text has no shingles and matches nothing. Texts are never truncated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.llm.arrays import flatten_lists, list_array, run_start_mask, rebatch_by_key
from airshed.llm.count_tree import (
    VECTOR_DIMENSIONS,
    CountTree,
    SetVectors,
    build_count_vectors,
)
from airshed.llm.frames import (
    join_on_row_key,
    prepare_shuffle_join,
    map_batches,
    row_key,
    temp_column_name,
)
from airshed.llm.shingles import SimilarityConfig, compute_shingle_profiles
from airshed.operators.components import connected_components
from airshed.runtime import checkpoint, broadcast_if_small

_SETS_PER_TILE = 256
# Number of blocks searched for each set in the first pass.
_FIRST_PASS_BLOCKS = 3


def jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = _SETS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id among transitively similar texts.

    There is one output row per input row, and other columns are ignored. Rows are linked by text only, so ``doc_id``
    may be duplicated or null; ``component_id`` is null if all its ids are. ``tile_sets`` does not affect the result.
    """
    return _compute_components(docs, similarity, tile_sets).select(
        "row.doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. All texts without words are kept."""
    duplicates = _compute_components(docs, similarity, _SETS_PER_TILE).filter(
        "leader IS NOT NULL"
    )
    keep_col = temp_column_name()
    key_col = temp_column_name()
    keep_flags = duplicates.groupBy("row", expr("row = leader").alias(keep_col)).count()
    keep_flags = checkpoint(
        keep_flags.filter(f"count > 1 OR NOT {keep_col}").drop("count")
    )
    flagged = join_on_row_key(docs, keep_flags)
    deduplicated = flagged.filter(isnull(keep_col))
    if not keep_flags.filter(keep_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(keep_col)
            .withColumn(key_col, row_key())
            .dropDuplicates([key_col])
            .drop(key_col)
        )
    return deduplicated.drop(keep_col)


def jaccard_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = _SETS_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between classes of documents with identical shingle sets, and the members of each class.

    Links are ``class_a, class_b, n_shared, n_union``, and members ``doc_id, class_id``, the smallest id in the class.
    Texts without words have no class. Near-duplicates produce quadratically many links, which ``jaccard_components``
    and ``drop_near_duplicates`` avoid.
    """
    profiles = compute_shingle_profiles(docs, similarity)
    sets = _deduplicate_sets(profiles)
    points = _vectorize_sets(sets).withColumn("component", col("set_id"))
    links = _verify_pairs(
        _find_candidate_pairs(
            _build_prefix_filter_tiles(points, similarity, tile_sets), similarity
        ),
        points,
        similarity,
    )
    members = profiles.filter("digest IS NOT NULL").select("row.doc_id", "digest")
    classes = broadcast_if_small(
        members.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    )
    set_to_class = broadcast_if_small(
        sets.join(classes, "digest").select("set_id", "class_id")
    )
    class_links = links.join(set_to_class.toDF("a", "of_a"), "a").join(
        set_to_class.toDF("b", "of_b"), "b"
    )
    links = class_links.selectExpr(
        "least(of_a, of_b) AS class_a",
        "greatest(of_a, of_b) AS class_b",
        "n_shared",
        "n_union",
    )
    return links, members.join(classes, "digest").drop("digest")


def _compute_components(
    docs: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Assign each ``row`` key a ``component_id``. In multi-row components, ``leader`` is the representative's key."""
    profiles = compute_shingle_profiles(docs, similarity)
    sets = _deduplicate_sets(profiles)
    set_components = _with_components(
        sets.select("set_id", "digest"),
        _cluster_similar_sets(_vectorize_sets(sets), similarity, tile_sets),
    )
    # Give texts without words their own join keys, because null keys would all be shuffled to one partition.
    rows = profiles.selectExpr(
        "row", "n_shingles", "coalesce(digest, binary(string(row))) AS digest"
    )
    rows = rows.join(
        broadcast_if_small(set_components.drop("set_id")), "digest", "left"
    )
    rows = checkpoint(
        rows.selectExpr(
            "row", "n_shingles", "coalesce(unhex(hex(component)), digest) AS `group`"
        )
    )
    leader = F.min(struct(isnull("row.doc_id"), "row"))["row"].alias("leader")
    groups = (
        rows.filter("n_shingles > 0")
        .groupBy("group")
        .agg(leader, count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    with_leader = rows.join(broadcast_if_small(groups.drop("n_rows")), "group", "left")
    return with_leader.withColumn(
        "component_id", coalesce("leader.doc_id", "row.doc_id")
    )


def _cluster_similar_sets(
    points: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Find the connected components of the similarity graph without listing every link among near-duplicates.

    The first pass tries only a few candidates per set, which is enough to connect groups of near-duplicates. The
    second pass is exhaustive, but only has to compare pairs from different components.
    """
    singletons = points.withColumn("component", col("set_id"))
    initial_pairs = _find_candidate_pairs(
        _build_minhash_tiles(singletons, tile_sets), similarity, best_only=True
    )
    components = connected_components(_verify_pairs(initial_pairs, points, similarity))
    remaining_pairs = _find_candidate_pairs(
        _build_prefix_filter_tiles(
            _with_components(points, components), similarity, tile_sets
        ),
        similarity,
    )
    cross_links = checkpoint(
        _verify_pairs(remaining_pairs, points, similarity).select("a", "b")
    )
    return (
        components
        if cross_links.isEmpty()
        else connected_components(cross_links.union(components))
    )


def _with_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(
        broadcast_if_small(components.toDF("set_id", "component")), "set_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "set_id"))


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Keep the first row of each distinct set, with its number as ``set_id``. Selecting it shuffles no shingles."""
    sets = profiles.filter(size("shingles") > 0).selectExpr(
        "number AS set_id", "digest", "shingles"
    )
    return sets.join(
        broadcast_if_small(
            sets.groupBy("digest").agg(F.min("set_id").alias("set_id")).drop("digest")
        ),
        "set_id",
    )


def _vectorize_sets(sets: DataFrame) -> DataFrame:
    """Compute each set's ``size``, the shingles ``shared`` with other sets (rarest first) and their ``vector``."""
    set_shingles = sets.select(
        "set_id", size("shingles").alias("size"), explode("shingles").alias("key")
    )
    shingle_counts = set_shingles.groupBy("key").count().filter("count > 1")
    by_rarity = sort_array(collect_list(struct("count", "key")))["key"].alias("shared")
    ranked = (
        set_shingles.join(prepare_shuffle_join(shingle_counts), "key")
        .groupBy("set_id", "size")
        .agg(by_rarity)
    )

    def to_count_vectors(shared: pa.Array) -> pa.Array:
        return list_array(
            build_count_vectors(*flatten_lists(shared)).ravel(),
            VECTOR_DIMENSIONS * np.arange(len(shared) + 1),
        )

    return checkpoint(
        ranked.withColumn("vector", arrow_udf(to_count_vectors, "array<int>")("shared"))
    )


def _salt(num_buckets: Column | str) -> Column:
    return pmod(xxhash64("set_id", "key"), num_buckets)


def _build_minhash_tiles(points: DataFrame, tile_sets: int) -> DataFrame:
    """Block sets by their lowest hashes, which near-duplicates mostly share. Salts vary by block, so tiles overlap."""
    members = points.withColumn(
        "key", explode(F.slice(sort_array("shared"), 1, _FIRST_PASS_BLOCKS))
    ).drop("shared")
    blocks = members.groupBy("key").count().filter("count > 1")
    tile = xxhash64("key", _salt(ceil(col("count") / tile_sets)))
    tile_columns = {"tile": tile, "probes": lit(True), "indexed": lit(True)}
    return members.join(broadcast_if_small(blocks), "key").withColumns(tile_columns)


def _build_prefix_filter_tiles(
    points: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Assign sets to tiles so that any two similar sets from different components share a tile.

    A similar set shares at least ``min_overlap`` shingles, so it contains one of any ``shared - min_overlap + 1``.
    Members of a block's largest component do not need to probe, since all other members probe against them.
    """
    min_overlap = f"(size * {similarity.percent}L + 99) DIV 100"
    prefix = expr(
        f"slice(shared, 1, int(greatest(size(shared) - {min_overlap} + 1, 0)))"
    )
    members = points.withColumn("key", explode(prefix)).drop("shared")
    component_counts = members.groupBy("key", "component").count()
    largest_component = F.max(struct("count", "component")).alias("top")
    blocks = component_counts.groupBy("key").agg(
        F.sum("count").alias("total"), largest_component
    )
    blocks = blocks.filter("total > top.count").selectExpr(
        "key",
        "top.component AS largest",
        f"ceil(total / {tile_sets}) AS index_lanes",
        f"ceil((total - top.count) / {tile_sets}) AS probe_lanes",
    )

    def assign_tiles(num_buckets_col, is_probe, tile_coords):
        def assign_tile(bucket):
            return struct(
                xxhash64("key", *tile_coords(bucket)).alias("tile"),
                lit(is_probe).alias("probes"),
            )

        return transform(sequence(lit(0), col(num_buckets_col) - 1), assign_tile)

    index_tiles = assign_tiles(
        "probe_lanes", False, lambda bucket: (_salt("index_lanes"), bucket)
    )
    probe_tiles = assign_tiles(
        "index_lanes", True, lambda bucket: (bucket, _salt("probe_lanes"))
    )
    assignments = when(col("component") == col("largest"), index_tiles).otherwise(
        concat(index_tiles, probe_tiles)
    )
    return (
        members.join(broadcast_if_small(blocks), "key")
        .select("*", inline(assignments))
        .withColumn("indexed", ~col("probes"))
    )


def _find_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, best_only: bool = False
) -> DataFrame:
    """Return the distinct pairs ``a, b`` that the per-tile trees cannot prune."""

    def search_trees(batches):
        for batch in rebatch_by_key(batches, "tile"):
            ids, sizes, labels = (
                batch[name].to_numpy() for name in ("set_id", "size", "component")
            )
            points = SetVectors(
                flatten_lists(batch["vector"])[0].reshape(-1, VECTOR_DIMENSIONS),
                sizes,
                labels,
            )
            probe_rows, index_rows = (
                np.flatnonzero(batch[name]) for name in ("probes", "indexed")
            )
            tile_ids = run_start_mask(batch["tile"].to_numpy()).cumsum()
            bounds = (
                np.searchsorted(tile_ids[index_rows], tile_ids[probe_rows], side)
                for side in ("left", "right")
            )
            tree = CountTree(SetVectors(*(column[index_rows] for column in points)))
            matches = tree.search(
                SetVectors(*(column[probe_rows] for column in points)),
                *bounds,
                similarity.percent,
            )
            pairs = ((probe_rows[probe], index_rows[point]) for probe, point in matches)
            for a, b in (
                [_select_best_candidates(pairs, points)] if best_only else pairs
            ):
                yield np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])

    # This sort order packs points of the same component and similar size into the same bounding boxes.
    partitioned = tiles.select(
        "tile", "component", "size", "set_id", "vector", "probes", "indexed"
    ).repartition("tile")
    ordered = partitioned.sortWithinPartitions(
        "tile", *([] if best_only else ["component"]), "size", "set_id"
    )
    return map_batches(ordered, search_trees, "a long, b long").distinct()


def _select_best_candidates(pairs, points: SetVectors) -> tuple[np.ndarray, np.ndarray]:
    """For each probe, select the candidate with the lowest fraction of unshared shingles, if it outranks the probe."""
    by_rank = np.argsort(-points.vectors.sum(axis=1) / points.sizes, kind="stable")
    rank = np.argsort(by_rank)
    best_rank = rank.copy()
    for probe, point in pairs:
        np.minimum.at(best_rank, probe, rank[point])
    return np.flatnonzero(best_rank < rank), by_rank[best_rank[best_rank < rank]]


def _verify_pairs(
    pairs: DataFrame, points: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that meet the similarity threshold. Only sets that appear in a pair are fetched."""
    endpoints = broadcast_if_small(
        pairs.select("a", "b", explode(array("a", "b")).alias("set_id"))
    )
    by_pair = points.join(endpoints, "set_id").groupBy("a", "b")
    pair_sets = by_pair.agg(
        collect_list("shared").alias("sets"), F.sum("size").alias("sizes")
    )
    overlaps = pair_sets.withColumn(
        "n_shared", expr("bigint(size(array_intersect(sets[0], sets[1])))")
    )
    overlaps = overlaps.selectExpr("a", "b", "n_shared", "sizes - n_shared AS n_union")
    return overlaps.filter(f"100 * n_shared >= {similarity.percent} * n_union")

"""Writes web pages as sorted, size-limited WARC files and reads them back.

Output is deterministic: the same pages produce byte-identical files regardless of partitioning or task retries.
Tasks open files through ``pyarrow.fs``, so the directory must be on a file system that both it and Spark can access.
"""

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lpad,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.frames import sparse_join
from airshed.llm.warc_format import (
    build_warcinfo_record,
    build_page_record,
    parse_page,
    parse_records,
)
from airshed.runtime import repartition_across_cluster
from airshed.sources import folders
from airshed.sources.versions import publish, read_published

_MANIFEST_SCHEMA = (
    "file string, shard int, part int, n_records long, n_bytes long, sha256 string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, refers_to_record string, "
    "payload_digest string, payload_bytes long, payload binary, file string"
)
# Shard boundaries come from a sample of the sort keys. Both the sample size and the key length are bounded.
_SAMPLES_PER_SHARD = 16
_MAX_SAMPLES = 2**19
_SORTED_URL_BYTES = 96
_BATCH_ROWS, _BATCH_BYTES = 1024, 2**22


def write_warc(
    pages: DataFrame,
    out_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 10**9,
    shards: int | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``) in ``out_dir`` with capture time ``date`` and return the manifest.

    Records are globally sorted by the first 96 bytes of the URL, then by id, and split into about ``shards`` ranges
    with one task each. A task rolls over to a new file when the next record would push the compressed size past
    ``file_bytes``; an oversized record gets its own file. The default is 32 shards, or one per ``file_bytes`` of input
    if that is more. Each file is written under a hidden temporary name, then renamed to include its digest. It is part
    of the archive once a manifest lists it, and the manifest is published by an atomic rename after all files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response and the others as revisits. Every row produces a record, and rows tied for the smallest id are all
    responses. Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and a page with a null
    id is never the target of a revisit. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"), col("url").alias("url"), payload
    )
    boundaries = spark.sparkContext.broadcast(
        _compute_shard_boundaries(pages, shards, file_bytes)
    )
    folders.create(spark, f"{out_dir}/files")
    dir_uri = _archive_dir_uri(spark, out_dir)

    def compress_records(rows):
        for row in rows:
            record = build_page_record(
                row["page_id"], row["url"], row["payload"], date, row["original"]
            )
            yield {
                "shard": bisect_right(boundaries.value, row["key"]),
                "key": row["key"],
                "member": _to_gzip_member(record),
            }

    def write_partition(rows):
        for shard, records in groupby(rows, itemgetter("shard")):
            yield from _write_shard(
                dir_uri, shard, map(itemgetter("member"), records), date, file_bytes
            )

    # Compress records before the shuffle so that it moves no more data than the size of the archive.
    keyed = _with_originals(pages, min_revisit_bytes).withColumn("key", _sort_key())
    members = _map_rows(
        keyed, compress_records, "shard int, key binary, member binary", heavy="member"
    )
    sharded = members.repartitionById(
        len(boundaries.value) + 1, "shard"
    ).sortWithinPartitions("shard", "key")
    return publish(
        _map_rows(sharded, write_partition, _MANIFEST_SCHEMA, heavy="file"),
        f"{out_dir}/manifest",
    )


def read_warc(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the response and revisit records from the files listed in the latest manifest in ``out_dir``.

    A revisit has the size and digest of the full payload, but a null ``payload``. Files are streamed, and a task
    fails if a digest or a file's record count does not match what was written.
    """
    manifest = read_published(spark, f"{out_dir}/manifest")
    dir_uri = _archive_dir_uri(spark, out_dir)

    def read_partition(entries):
        fs, path = _resolve_filesystem(dir_uri)
        for entry in entries:
            n_records = 0
            with fs.open_input_stream(
                f"{path}/{entry['file']}", None
            ) as raw, gzip.open(raw) as stream:
                for headers, block in parse_records(stream):
                    if headers["warc-type"] != "warcinfo":
                        n_records += 1
                        yield parse_page(headers, block) | {"file": entry["file"]}
            if n_records != entry["n_records"]:
                raise ValueError(
                    f"{entry['file']} holds {n_records} of its {entry['n_records']} records."
                )

    return _map_rows(
        repartition_across_cluster(manifest.select("file", "n_records")),
        read_partition,
        _RECORD_SCHEMA,
        heavy="payload",
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page that each duplicate refers to. Finding it shuffles digests, not payloads."""
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    eligible = pages.where(length("payload") >= min_revisit_bytes)
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    duplicates = (
        eligible.groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = sparse_join(pages, col("digest"), duplicates.drop("copies"), "left")
    return joined.selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(first.page_id <=> page_id, NULL, first) AS original",
    )


def _sort_key() -> Column:
    """Return a binary key that sorts by URL prefix, then by id, with a row hash as the tiebreaker."""
    url_prefix = substring(
        coalesce("url", lit("")).cast("binary"), 1, _SORTED_URL_BYTES
    )
    tiebreakers = [
        col("page_id").bitwiseXOR(lit(-(2**63))),
        xxhash64("page_id", "url", "payload"),
    ]
    hex_suffix = concat_ws(
        "", *(lpad(F.hex(column), 16, "0") for column in tiebreakers)
    )
    return concat(url_prefix, lit(b"\0"), hex_suffix.cast("binary"))


def _compute_shard_boundaries(
    pages: DataFrame, shards: int | None, file_bytes: int
) -> list[bytes]:
    """Return boundary keys that split the pages into ranges of roughly equal size.

    Spark's range partitioning samples at random. Here pages are sampled by key hash, with probability proportional
    to their size, so the boundaries depend only on the data.
    """
    keyed = pages.select(
        _sort_key().alias("key"),
        (length("payload") + len(build_warcinfo_record("", ""))).alias("size"),
    )
    total_bytes = keyed.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(32, total_bytes // file_bytes)
    bytes_per_sample = max(
        1, total_bytes // min(shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES)
    )
    sampled = (
        keyed.where(pmod(xxhash64("key"), lit(bytes_per_sample)) < col("size"))
        .select("key")
        .distinct()
    )
    keys = sorted(sampled.toArrow()["key"].to_pylist())
    return (
        sorted({keys[len(keys) * shard // shards] for shard in range(1, shards)})
        if keys
        else []
    )


def _write_shard(
    dir_uri: str, shard: int, members: Iterator[bytes], date: str, file_bytes: int
) -> Iterator[dict]:
    fs, path = _resolve_filesystem(dir_uri)
    member = next(members)
    for part in count():
        stem = f"{shard:06d}-{part:04d}"
        temp_path = f"{path}/_open-{uuid.uuid4().hex}"
        warcinfo = _to_gzip_member(build_warcinfo_record(stem, date))
        digest = hashlib.sha256(warcinfo)
        n_bytes = len(warcinfo)
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            stream.write(warcinfo)
            while member and (not n_records or n_bytes + len(member) <= file_bytes):
                stream.write(member)
                digest.update(member)
                n_bytes, n_records, member = (
                    n_bytes + len(member),
                    n_records + 1,
                    next(members, None),
                )
        # Overwriting is safe: only an earlier attempt with identical content can have used this name.
        name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{path}/{name}")
        yield dict(
            file=name,
            shard=shard,
            part=part,
            n_records=n_records,
            n_bytes=n_bytes,
            sha256=digest.hexdigest(),
        )
        if not member:
            return


def _to_gzip_member(record: bytes) -> bytes:
    """Compress a record as its own gzip member so that readers can seek to any record."""
    return gzip.compress(record, compresslevel=6, mtime=0)


def _archive_dir_uri(spark: SparkSession, out_dir: str) -> str:
    """Return the URI of the directory of archive files, including the file system scheme."""
    return folders.glob_paths(spark, f"{out_dir}/files")[0]


def _resolve_filesystem(dir_uri: str) -> tuple[FileSystem, str]:
    if dir_uri.startswith("file:"):
        return LocalFileSystem(), dir_uri.removeprefix("file:")
    return FileSystem.from_uri(dir_uri.replace("s3a://", "s3://", 1))


def _map_rows(df: DataFrame, func, schema: str, heavy: str) -> DataFrame:
    """Stream each partition through ``func`` as dicts, capping output batches by the size of the ``heavy`` column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches):
        chunks = (
            batch[start : start + _BATCH_ROWS]
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        results = func(chain.from_iterable(chunk.to_pylist() for chunk in chunks))
        return (
            pa.RecordBatch.from_pylist(batch, arrow_schema)
            for batch in _batch_rows(results, heavy)
        )

    return df.mapInArrow(map_partition, schema)


def _batch_rows(rows: Iterable[dict], heavy: str) -> Iterator[list[dict]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[heavy] or "")
        if size >= _BATCH_BYTES or len(batch) == _BATCH_ROWS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch

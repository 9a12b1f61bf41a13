"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

The cost of a batch is proportional to the documents it changes, plus one rewrite of the small totals table. The rest
of the corpus is never recounted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    octet_length,
    regexp_count,
    struct,
    zeroifnull,
)

from airshed.llm.pieces import SentencePieceCodec, encode_texts
from airshed.runtime import checkpoint
from airshed.sources.versions import VersionedTable

WHITESPACE_VERSION = "whitespace@1"
GROUP_KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in GROUP_KEYS),
        *(f"{measure} long" for measure in MEASURES),
    ]
)


def count_tokens(docs: DataFrame, *codecs: SentencePieceCodec) -> DataFrame:
    """Return ``doc_id``, the ``GROUP_KEYS``, ``n_tokens`` and ``n_bytes`` for each row of ``docs`` and each tokenizer.

    The whitespace tokenizer is always included. A null or empty text has 0 tokens and bytes. Long texts are not
    truncated and rows are not deduplicated. Other columns are ignored, and empty input gives empty output.
    """
    counted = docs.select("doc_id", "source", "lang", "text")
    counts = {WHITESPACE_VERSION: regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))}
    for index, codec in enumerate(codecs):
        counted = encode_texts(counted, codec).withColumnRenamed(
            "n_tokens", f"count_{index}"
        )
        counts[codec.version] = col(f"count_{index}")
    by_version = [
        struct(
            lit(version).alias("tokenizer_version"),
            zeroifnull(count).cast("long").alias("n_tokens"),
        )
        for version, count in counts.items()
    ]
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id", "source", "lang", inline(array(*by_version)), n_bytes
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents. Duplicate rows each count, and a null count is treated as 0."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given the keys and counts they were inserted with."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose counts, source or language changed. Unchanged rows cancel out."""
    return delete_deltas(before).unionByName(insert_deltas(after))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    amounts = [lit(1), zeroifnull("n_tokens"), zeroifnull("n_bytes")]
    keys = [col(key).cast("string").alias(key) for key in GROUP_KEYS]
    return counts.select(
        *keys,
        *(
            (sign * amount).cast("long").alias(name)
            for name, amount in zip(MEASURES, amounts)
        ),
    )


class TokenRollup:
    """A versioned table of token totals. Batch ``n`` is committed as version ``n`` by a single atomic rename.

    A null source or language forms its own group. A group is dropped when its last document is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA)

    def totals(self, after_batch: int | None = None) -> DataFrame:
        """Return the ``GROUP_KEYS`` and ``MEASURES``, latest or as of ``after_batch``. Empty before the first batch."""
        return (
            self._table.latest()
            if after_batch is None
            else self._table.read([after_batch])
        )

    def next_batch(self) -> int:
        """Return the id that the next batch must use."""
        return self._table.next_version()

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply ``deltas`` idempotently, returning False if the batch is already committed. Works with ``foreachBatch``.

        Batch ids are consecutive from 0, so two writers can never both build on the same totals. Raises ``ValueError``
        on a gap, or if the deltas subtract more than a group holds. Empty deltas commit an empty batch.
        """
        if self._table.has(batch_id):
            return False
        if batch_id and not self._table.has(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id - 1} must be committed before batch {batch_id}."
            )
        merged = self._table.read([batch_id - 1] if batch_id else []).unionByName(
            deltas.select(*GROUP_KEYS, *MEASURES)
        )
        totals = checkpoint(
            merged.groupBy(*GROUP_KEYS).agg(
                *(F.sum(name).alias(name) for name in MEASURES)
            )
        )
        is_invalid = "least(n_docs, n_tokens, n_bytes) < 0 OR (n_docs = 0 AND greatest(n_tokens, n_bytes) > 0)"
        if invalid_row := totals.filter(is_invalid).first():
            raise ValueError(
                f"Batch {batch_id} takes out what was never added, which would leave {invalid_row.asDict()}."
            )
        self._table.commit(totals.filter("n_docs > 0").hint("rebalance"), batch_id)
        return True

"""DataFrame steps that several corpus operators share."""

import ctypes
import pickle
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.llm.arrays import slice_texts
from airshed.runtime import (
    BROADCAST_BYTES_KEY,
    checkpoint,
    get_setting,
    measure_size_bytes,
)
from airshed.sources import folders

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOOM_FILTER_WORDS = 2**19


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``documents``, ``labels``, ``benchmark`` or ``pages`` of a data folder."""
    return spark.read.parquet(
        folders.literal(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class, which executors then need not have installed."""

    class WithCode:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(WithCode())


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, evaluating it once."""
    spare = temp_column_name()
    return (
        rows.withColumn(spare, struct)
        .withColumns({name: col(spare)[name] for name in names})
        .drop(spare)
    )


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` makes as arrays from a few megabytes of texts at a time."""
    columns = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(columns)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_texts(texts):
                yield _to_record_batch(
                    compute(texts[part]), arrow_schema
                ).to_struct_array()
        release_memory()

    _limit_arrow_batch_size(docs.sparkSession)
    # The optimiser would copy a deterministic function into each filter on its result, and so run it twice.
    return with_struct_fields(
        docs, arrow_udf(measure, columns).asNondeterministic()("text"), columns.names
    )


def map_batches(
    rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """``mapInArrow`` for a ``task`` that yields the columns of ``schema`` as plain sequences of arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches):
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in task(batches)
        )
        release_memory()

    _limit_arrow_batch_size(rows.sparkSession)
    typed.__name__ = task.__name__
    return rows.mapInArrow(typed, schema)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=schema.names).cast(schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session says otherwise, send Python 4 MB at a time. Each batch is held in several buffers at once."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def release_memory() -> None:
    """Hand freed memory back to the system. A Python process would keep whatever its largest task needed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def row_key() -> Column:
    """Tells documents apart even where ``doc_id`` is null or repeated. Rows equal in id and text share a key."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def join_on_row_key(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the columns of ``findings``, which has at most one row per ``row`` key. Other documents get nulls."""
    names = [name for name in findings.columns if name != "row"]
    found = temp_column_name()
    joined = sparse_join(
        docs, row_key(), findings.select("row", F.struct(*names).alias(found)), "left"
    )
    return with_struct_fields(joined, col(found), names).drop(found)


def sparse_join(
    rows: DataFrame, key: Column, table: DataFrame, how: str = "inner"
) -> DataFrame:
    """An inner or left join of wide ``rows`` to a derived ``table`` whose first column has the ``key`` of a few.

    That column is dropped. A table that measures small is broadcast. For a larger one, only the rows that pass a
    sieve of its keys are shuffled, and adaptive execution splits their hot keys. The others stay where they are.
    """
    known = temp_column_name()
    passes = temp_column_name()
    table = checkpoint(table.toDF(known, *table.columns[1:]))
    if measure_size_bytes(table) <= get_setting(rows.sparkSession, BROADCAST_BYTES_KEY):
        return rows.join(broadcast(table), key == col(known), how).drop(known)
    sifted = with_bloom_filter_flag(rows, key, table.select(known), passes)
    joined = (
        sifted.where(passes)
        .join(table.hint("merge"), key == col(known), how)
        .drop(known)
    )
    if how == "left":
        joined = joined.unionByName(
            sifted.where(f"NOT {passes}"), allowMissingColumns=True
        )
    return joined.drop(passes)


def with_bloom_filter_flag(
    rows: DataFrame, key: Column, members: DataFrame, name: str
) -> DataFrame:
    """Add the column ``name``, which is false only if ``key`` is not in the one column of ``members``.

    Both must have the same type. The sieve is a Bloom filter in which a key sets three bits of one 64-bit word. Its
    size is fixed, so it can be broadcast. Past some ten million members it lets ever more other keys through.
    """
    word = temp_column_name()
    bits = temp_column_name()

    def place(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        one = lit(1).cast("long")
        shifts = (
            (shiftrightunsigned(hashed, at) % 64).cast("int") for at in (46, 52, 58)
        )
        first, second, third = (
            call_function("shiftleft", one, shift) for shift in shifts
        )
        return pmod(hashed, lit(_BLOOM_FILTER_WORDS)), first.bitwiseOR(
            second
        ).bitwiseOR(third)

    member_word, member_bits = place(col(members.columns[0]))
    sieve = members.groupBy(member_word.alias(word)).agg(
        bit_or(member_bits).alias(bits)
    )
    own_word, own_bits = place(key)
    looked_up = rows.join(broadcast(sieve), own_word == col(word), "left")
    all_set = coalesce(col(bits).bitwiseAND(own_bits) == own_bits, lit(False))
    return looked_up.withColumn(name, all_set).drop(word, bits)


def prepare_shuffle_join(rows: DataFrame) -> DataFrame:
    """Prepare a derived table with many rows per document for a join. It is never broadcast.

    As in ``lookup_side``, the checkpoint lets adaptive execution split the other side's hot keys.
    """
    return checkpoint(rows).hint("merge")


def merge_spans(spans: DataFrame, key: str, name: str) -> DataFrame:
    """For each text or piece, the sorted array of its spans once those that overlap or touch are joined."""
    in_order = Window.partitionBy(key).orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("opens", coalesce(col("start") > reach, lit(True)))
    numbered = flagged.withColumn("run", count_if("opens").over(in_order))
    runs = numbered.groupBy(key, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy(key).agg(
        sort_array(collect_list(F.struct("start", "end"))).alias(name)
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, not once per element of an array that it is used in."""
    return transform(array(value), lambda bound: body(bound))[0]

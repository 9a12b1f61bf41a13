"""Jobs that run the corpus operators on full tables in a data directory and return one result row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
    zeroifnull,
)

from airshed.llm.decontamination import find_contamination
from airshed.llm.frames import read_corpus_table
from airshed.llm.jaccard import jaccard_components
from airshed.llm.personal_data import BASE_PII_TYPES, find_personal_data
from airshed.llm.pieces import SentencePieceCodec, encode_texts
from airshed.llm.quality_classifier import fit_quality_model, score_quality
from airshed.llm.quality_rules import evaluate_quality
from airshed.llm.repeats import remove_duplicate_substrings
from airshed.llm.shingles import SimilarityConfig
from airshed.llm.toxicity import fit_classifier_chain, score_toxicity
from airshed.llm.warc import read_warc, write_warc
from airshed.runtime import resolve_output_dir


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return encode_texts(
        _read_texts(spark, data_dir), SentencePieceCodec(model_path), round_trip=True
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category. Labels in the 20% ``held_out`` split are not used."""
    texts = _read_texts(spark, data_dir)
    chain = fit_classifier_chain(
        texts, read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    scored = score_toxicity(texts, chain)
    return scored.select(
        "doc_id", "toxic", "score", "category_scores", _is_holdout().alias("held_out")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking texts at 85% Jaccard similarity on four-word shingles."""
    return jaccard_components(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4, percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. The 20% ``held_out`` split is excluded from training."""
    texts = _read_texts(spark, data_dir)
    trusted = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .filter("quality = 1")
    )
    scored = score_quality(
        texts, fit_quality_model(texts.filter(~_is_holdout()), trusted)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its distances from its language's baseline, and whether it is kept."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in duplicated 400-byte substrings, and a digest of the remaining bytes.

    ``n_shared_words`` counts the words in passages of more than 50 words that also appear in another document,
    whether or not they were removed.
    """
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    n_shared_words = aggregate(
        "shared_passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), passage_words=51
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_shared_words.alias("n_shared_words"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return the metadata of each page's record."""
    warc_dir = resolve_output_dir(spark, out_dir)
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "file"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""

    def filter_spans(*pii_types):
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans):
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by a benchmark 10-gram, and a summary of the matched items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    """Flag a deterministic 20% of ids as the holdout set for evaluating classifiers. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)

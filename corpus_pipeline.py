"""Corpus preprocessing pipeline: drop toxic texts, near-duplicates and benchmark leaks, mask PII, then tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with ``labels`` and ``benchmark``.
All stages but the last preserve the input columns. Null and empty texts pass through and produce no tokens, long
texts are not truncated, duplicate rows that contain words are deduplicated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from airshed.llm.decontamination import decontaminate
from airshed.llm.frames import read_corpus_table
from airshed.llm.jaccard import drop_near_duplicates
from airshed.llm.personal_data import mask_personal_data
from airshed.llm.pieces import SentencePieceCodec, encode_texts
from airshed.llm.toxicity import drop_toxic, fit_classifier_chain
from airshed.runtime import resolve_output_dir
from airshed.sources import folders
from airshed.sources.versions import publish, read_published


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled ``docs``. No-op if there are no labels."""
    return drop_toxic(
        docs, fit_classifier_chain(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity over five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and adjust ``n_chars`` by the change in text length."""
    if "n_chars" not in docs.columns:
        return mask_personal_data(docs)
    text_length = zeroifnull(length("text"))
    masked_df = mask_personal_data(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return masked_df.withColumn("n_chars", col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the original text."""
    return encode_texts(docs, SentencePieceCodec(), round_trip=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage writes Parquet to ``out_dir`` for the next stage to read.

    Stage outputs are published atomically, and a rerun in the same directory resumes after the last completed stage.
    """
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_root}/{name}"
        if not folders.glob_paths(spark, path, "version=*"):
            publish(stage(spark, docs, sf_dir), path)
        docs = read_published(spark, path)
    return docs

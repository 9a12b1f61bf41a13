"""Helpers for building small test corpora. All texts, identifiers and insults in this package are synthetic."""

import random
from collections import Counter
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.llm.pieces import SentencePieceCodec
from airshed.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two WORDS\x0bhere",
    "ÄÖ 中文 🙂 é\x00\x85 end",
    "x" * 70_000,
]
_COMMON_WORDS = "the of and to a in is that it for was on with as be by".split()
_SYLLABLES = "ba ke li mo nu ra se ti vo wu an er".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences from common words and random pseudo-words."""
    rng = random.Random(seed)

    def generate_word(index):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else pseudo_word
        return word.capitalize() if index % 11 == 0 else word + "." * (index % 11 == 10)

    return " ".join(map(generate_word, range(n_words)))


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices("qxzj", k=8))
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None
) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``texts``."""
    records = zip(ids or range(len(texts)), texts, langs or ["en"] * len(texts))
    rows = [
        (doc_id, text, lang, "web", None if text is None else len(text))
        for doc_id, text, lang in records
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one that needs quoting."""
    names = "row key count owner digest document start end kind pattern spans score toxic payload n_tokens a.b version"
    return docs.withColumns(dict.fromkeys(names.split(), lit("extra")))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


@cache
def codec() -> SentencePieceCodec:
    """Return a cached codec for the default SentencePiece model."""
    return SentencePieceCodec()

"""Quality rules that ask how far a document is from what is usual for its language. Built-in functions only."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_prepend,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from airshed.llm.frames import bind_once
from airshed.runtime import checkpoint, broadcast_if_small

# A character belongs to the first class that takes it, and to a last class if none does.
_CHAR_CLASSES = {
    "small letters": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "spaces": r"\s",
    "capitals": r"[\p{Lu}\p{Lt}]",
    "symbols": r"[#*$%&|<>]",
    "digits": r"\p{N}",
    "exclamations": r"[!?]",
    "punctuation": r"\p{P}",
}


class QualityRules(NamedTuple):
    """The limits that a document must keep. Distances run from 0 to 1."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    common_words: int = 16
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    # A histogram of fewer characters or words says too little to be judged.
    min_judged_characters: int = 200
    min_judged_words: int = 50
    # Nor can a language serve as a yardstick if fewer of its documents pass the base rules.
    min_reference_documents: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Measure and judge every row ``doc_id, text, lang``, repeated or not.

    Other columns are ignored, and no rows give none. Words lie between ASCII white space.
    Besides ``doc_id`` and ``lang``, the result has

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and
      ``n_repeat_words`` (words in a window that the text holds twice or more),
    - ``base_failed``: the text has too few words or repeats too many,
    - ``character_distance`` and ``word_distance``: the Jensen-Shannon distances of its histograms of character
      classes and of its language's commonest words from the typical ones of the language's documents that pass the
      base rules; null where the text or the language is too small to tell,
    - ``kept``: it passes the base rules, and no distance exceeds its limit by more than its length explains.

    A null text is empty, and so is not kept. Long texts are measured whole. Words that tie for the last common place
    are taken in alphabetical order. Texts without a language are only compared with each other by character classes.
    """
    texts = docs.select("doc_id", "lang", coalesce("text", lit("")).alias("text"))
    measured = checkpoint(
        _compute_metrics(
            texts.join(
                broadcast_if_small(_top_words_by_language(texts, rules)), "lang", "left"
            ),
            rules,
        )
    )
    usual = broadcast_if_small(
        _baseline_distributions(measured, rules)
    ).withColumnRenamed("lang", "usual_lang")
    compared = measured.join(usual, col("lang").eqNullSafe(col("usual_lang")), "left")
    words_judged = col("lang").isNotNull() & (col("n_words") >= rules.min_judged_words)
    characters_judged = col("n_chars") >= rules.min_judged_characters
    compared = compared.withColumns(
        {
            "character_distance": when(
                characters_judged, js_distance("class_shares", "usual_class_shares")
            ),
            "word_distance": when(
                words_judged, js_distance("word_shares", "usual_word_shares")
            ),
        }
    )
    odd_characters = _significantly_exceeds(
        "character_distance",
        rules.max_character_distance,
        len(_CHAR_CLASSES),
        "n_chars",
    )
    odd_words = _significantly_exceeds(
        "word_distance", rules.max_word_distance, rules.common_words, "n_words"
    )
    kept = (~col("base_failed") & ~odd_characters & ~odd_words).alias("kept")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return compared.select(
        "doc_id",
        *counts,
        "base_failed",
        kept,
        "lang",
        "character_distance",
        "word_distance",
    )


def js_distance(shares: Column | str, others: Column | str) -> Column:
    """The Jensen-Shannon distance, in bits, of two arrays of shares that each add up to 1."""

    def surprise(share, mean):
        return when(share > 0, share * log2(share / mean)).otherwise(0.0)

    terms = zip_with(
        shares, others, lambda p, q: surprise(p, (p + q) / 2) + surprise(q, (p + q) / 2)
    )
    return sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(terms: Column) -> Column:
    return aggregate(terms, lit(0.0), lambda total, term: total + term)


def _significantly_exceeds(
    distance: str, limit: float, degrees_of_freedom: int, draws: str
) -> Column:
    """By chance alone, the squared distance of a sample is about 0.18 times its degrees of freedom per draw."""
    chance = try_divide(lit(0.4 * degrees_of_freedom), col(draws))
    return coalesce(col(distance) ** 2 > limit**2 + chance, lit(False))


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def _top_words_by_language(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Both the counts and the top places are first taken within each task, so a large language is no burden."""
    words = texts.filter("lang IS NOT NULL").select(
        "lang", explode_outer(_split_words(col("text"))).alias("word")
    )
    counts = words.groupBy("lang", "word").agg(F.count("word").alias("uses"))
    place = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "word"))
    top = counts.withColumn("place", place).filter(col("place") <= rules.common_words)
    return top.groupBy("lang").agg(sort_array(collect_list("word")).alias("common"))


def _compute_metrics(texts: DataFrame, rules: QualityRules) -> DataFrame:
    common = coalesce("common", array().cast("array<string>"))

    def of_words(words):
        return struct(
            size(words).cast("long").alias("n_words"),
            _count_repeated_words(words, rules.window_words)
            .cast("long")
            .alias("n_repeat_words"),
            transform(
                common, lambda word: size(words) - size(array_remove(words, word))
            ).alias("word_counts"),
        )

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    counted = texts.select(
        "doc_id",
        "lang",
        length("text").cast("long").alias("n_chars"),
        _count_char_classes(col("text"), list(_CHAR_CLASSES.values()))
        .cast("array<long>")
        .alias("class_counts"),
        bind_once(lines, lambda all_: size(all_) - size(array_distinct(all_)))
        .cast("long")
        .alias("n_dup_lines"),
        inline(transform(array(_split_words(col("text"))), of_words)),
    )
    in_class = {
        name: col("class_counts")[number] for number, name in enumerate(_CHAR_CLASSES)
    }
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    derived = {
        "word_chars": col("n_chars") - in_class["spaces"],
        "n_symbols": in_class["symbols"],
        "base_failed": (col("n_words") < rules.min_words) | repetitive,
        "class_shares": _to_distribution("class_counts", "n_chars"),
        "word_shares": _to_distribution("word_counts", "n_words"),
    }
    return counted.withColumns(derived).drop("class_counts", "word_counts")


def _count_char_classes(text: Column, classes: list[str]) -> Column:
    """Each class is counted by cutting it out, so only the first needs the whole text."""
    if not classes:
        return array().cast("array<int>")

    def counts(rest):
        return array_prepend(
            _count_char_classes(rest, classes[1:]), length(text) - length(rest)
        )

    return bind_once(regexp_replace(text, f"{classes[0]}+", ""), counts)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Sorting puts equal windows next to each other. Most texts repeat none and are spared the sort."""

    def covered(windows):
        numbered = transform(
            windows,
            lambda window, start: struct(window.alias("text"), start.alias("start")),
        )
        found = bind_once(
            bind_once(sort_array(numbered), repeated_starts), length_of_union
        )
        return when(size(array_distinct(windows)) < size(windows), found).otherwise(0)

    def repeated_starts(ordered):
        def repeated(window, at):
            return window["text"].isin(
                get(ordered, at - 1)["text"], get(ordered, at + 1)["text"]
            )

        return sort_array(F.filter(ordered, repeated)["start"])

    def length_of_union(starts):
        new_words = transform(
            starts, lambda start, at: least(start - get(starts, at - 1), lit(width))
        )
        return aggregate(new_words, lit(0), lambda total, count: total + count)

    # Inside a lambda, ``slice`` would copy the whole array for every window.
    starts = sequence(lit(0), size(words) - width)
    windows = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + step] for step in range(width))),
    )
    return when(size(words) > width, bind_once(windows, covered)).otherwise(0)


def _to_distribution(counts: str, total: str) -> Column:
    """The share of each count in the total, and then that of all the rest."""
    rest = aggregate(counts, col(total), lambda left, count: left - count)
    bins = array_append(col(counts).cast("array<long>"), rest)
    return transform(bins, lambda count: count / greatest(col(total), lit(1)))


def _baseline_distributions(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """Every document weighs the same. Averaging square roots keeps a minority of junk from shifting the result."""

    def centre(name, bins):
        squares = array_compact(
            array(*(avg(sqrt(get(name, at))) ** 2 for at in range(bins + 1)))
        )
        return transform(squares, lambda square: square / _array_sum(squares)).alias(
            f"usual_{name}"
        )

    means = centre("class_shares", len(_CHAR_CLASSES)), centre(
        "word_shares", rules.common_words
    )
    usual = (
        measured.filter("NOT base_failed AND n_words > 0")
        .groupBy("lang")
        .agg(F.count("*").alias("n_docs"), *means)
    )
    return usual.filter(col("n_docs") >= rules.min_reference_documents).drop("n_docs")

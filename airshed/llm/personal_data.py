"""Detects and masks personal data (PII) using only built-in Spark functions.

Identifiers with a known format are the seeds. The words preceding them are candidate patterns. Patterns and
identifiers then score each other over a few passes, and the trusted patterns detect identifiers of any other format.
See Agichtein and Gravano, "Snowball: extracting relations from large plain-text collections", 2000.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    explode_outer,
    expm1,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from airshed.llm.frames import (
    join_on_row_key,
    bind_once,
    row_key,
    with_bloom_filter_flag,
)
from airshed.runtime import checkpoint, broadcast_if_small

BASE_PII_TYPES = ("email", "ip", "card", "phone")
# Spans of the last two types are dropped when they overlap a span of an earlier type.
PII_TYPES = (*BASE_PII_TYPES, "secret", "context")

_TOKEN_CHARS = "A-Za-z0-9_@./+-"
# Lookbehinds and possessive quantifiers don't affect matches. They keep time linear and stack use flat on long runs.
_PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|(?<=[\"'])[0-9A-Fa-f]{32,}+(?=[\"']))",
    # Candidate identifiers: six or more characters, including a digit, an underscore or an at sign.
    "context": rf"(?<![{_TOKEN_CHARS}])(?=[A-Za-z./+-]*+[0-9_@])[{_TOKEN_CHARS}]{{5,}}[A-Za-z0-9]",
}
_CONTEXT_CHARS = 64


class BootstrapConfig(NamedTuple):
    """Bootstrapping settings and the thresholds a pattern must meet to be trusted."""

    passes: int = 3
    # Minimum summed confidence of the distinct identifiers that follow the pattern; a seed counts as 1.
    min_support: float = 3.0
    # Minimum ratio of that sum to the number of distinct identifiers that follow the pattern.
    min_confidence: float = 0.6
    # Minimum fraction of the pattern's occurrences followed by an identifier, which excludes words such as "the".
    min_slot_share: float = 0.05
    # Fraction of a pattern's confidence passed to the identifiers it finds, so that chains of inference decay.
    decay: float = 0.9


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``, an array of ``kind, start, end`` in ``PII_TYPES`` order and then by ``start``.

    Offsets are 0-based code points, and ends are exclusive. ``BASE_PII_TYPES`` spans are the leftmost matches of each
    format that pass validation (octets up to 255; 16 to 19 digits and the Luhn check; 8 to 15 digits), and may overlap
    each other. ``secret`` is an access key in a well-known format or a quoted run of 32 or more hexadecimal digits.
    ``context`` is any other identifier following a learned pattern. ``seeds`` may list more known ones as ``entity``.

    A null or empty text has no spans, and long texts are searched in full. Repeats of an identifier count towards a
    pattern's support only once. ``doc_id`` may be null or duplicated.

    Duplicate rows get identical results, other columns pass through unless a new column has the same name, and empty
    input gives empty output.
    """
    mentions = _extract_mentions(docs)
    trusted_patterns = broadcast_if_small(
        _bootstrap_patterns(docs, mentions, seeds, config).select("pattern")
    )
    candidates = mentions.filter("kind = 'context'").withColumn(
        "pattern", explode("patterns")
    )
    detected = mentions.filter("kind != 'context'").unionByName(
        candidates.join(trusted_patterns, "pattern").drop("pattern")
    )
    sorted_spans = sort_array(
        collect_set(struct("rank", struct("kind", "start", "end").alias("span")))
    )
    annotated = join_on_row_key(
        docs, detected.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    )
    return annotated.withColumn("spans", coalesce("spans", array()))


def learn_patterns(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the ``pattern, support, confidence`` rows that ``find_personal_data`` would trust, for manual review."""
    return _bootstrap_patterns(docs, _extract_mentions(docs), seeds, config)


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans merge into the first span's tag. Null texts, texts without spans and other columns are unchanged.
    """
    annotated = find_personal_data(
        docs.select("doc_id", "text", struct("*").alias("document")), seeds, config
    )
    masked_text = when(
        size("spans") > 0, _mask_spans(col("text"), col("spans"))
    ).otherwise(col("text"))
    return annotated.select(
        col("document").withField("text", masked_text).alias("document")
    ).select("document.*")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per identifier occurrence in each document, with its offsets and the preceding ``patterns``."""
    texts = docs.select(row_key().alias("row"), "text").filter(
        col("text").rlike("[0-9_@\"']|AKIA")
    )
    matches = concat(
        *(_find_regex_matches(col("text"), pii_type) for pii_type in PII_TYPES)
    )
    mentions = texts.select("row", inline_outer(matches)).filter("kind IS NOT NULL")
    # Each window partition holds only the mentions of one text.
    forward_window = (
        Window.partitionBy("row")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    backward_window = forward_window.orderBy(desc("start"), "rank")
    is_overlapped = lit(False)
    for rank in range(len(BASE_PII_TYPES), len(PII_TYPES)):
        prev_max_end = F.max(when(col("rank") < rank, col("end"))).over(forward_window)
        next_start = F.min(when(col("rank") < rank, col("start"))).over(backward_window)
        is_overlapped |= (col("rank") == rank) & (
            (prev_max_end > col("start")) | (next_start < col("end"))
        )
    return checkpoint(
        mentions.distinct()
        .withColumn("covered", is_overlapped)
        .filter("covered IS NOT TRUE")
        .drop("covered")
    )


def _find_regex_matches(text: Column, pii_type: str) -> Column:
    """Find the valid matches of a PII type. Spark gives no match offsets, so sum the match and gap lengths instead."""

    def build_mentions(matches, gaps):
        def build_mention(end, i):
            fields = {
                "rank": lit(PII_TYPES.index(pii_type)),
                "kind": lit(pii_type),
                "start": end - length(matches[i]),
                "end": end,
                "entity": matches[i],
                "patterns": _extract_context_patterns(gaps[i]),
            }
            return when(
                _is_valid_match(pii_type, matches[i]),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return array_compact(
            transform(_prefix_scan(lengths, lambda a, b: a + b), build_mention)
        )

    def locate_matches(matches):
        gaps = split(text, _PII_REGEXES[pii_type])
        return when(
            size(matches) > 0,
            bind_once(gaps, lambda bound_gaps: build_mentions(matches, bound_gaps)),
        ).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(_PII_REGEXES[pii_type]), 0), locate_matches
    )


def _prefix_scan(values: Column, combine) -> Column:
    """Compute running sums or maxima of non-negative numbers by doubling. Appending one at a time is quadratic."""

    def scan_step(acc, level):
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(bound_values):
        return aggregate(
            sequence(lit(0), log2(size(bound_values) + 1).cast("int")),
            bound_values.cast("array<int>"),
            scan_step,
        )

    return bind_once(values, scan)


def _is_valid_match(pii_type: str, match: Column) -> Column:
    digits = regexp_replace(match, "[^0-9]", "")
    if pii_type == "ip":
        return forall(
            split(match, r"\."),
            lambda octet: octet.rlike("^0*+(1?[0-9]?[0-9]?|2[0-4][0-9]|25[0-5])$"),
        )
    if pii_type == "card":
        return length(digits).between(16, 19) & _passes_luhn(digits)
    return length(digits).between(8, 15) if pii_type == "phone" else lit(True)


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        aggregate(
            weighted,
            lit(0),
            lambda total, value: total + value - 9 * (value > 9).cast("int"),
        )
        % 10
        == 0
    )


def _tokenize(text: Column) -> Column:
    """Split a text into lowercase words, dropping the punctuation that separates a key from its value."""
    return regexp_extract_all(lower(text), lit("[^ \t\n\r=:#\"'(<]+"), 0)


def _build_patterns(previous_word: Column, last_word: Column) -> Column:
    """Build the unigram and bigram patterns from the last two words before a slot."""
    return array(last_word, concat(previous_word, lit(" "), last_word))


def _extract_context_patterns(gap: Column) -> Column:
    def build_trailing_patterns(words):
        return _build_patterns(
            try_element_at(words, lit(-2)), try_element_at(words, lit(-1))
        )

    return array_compact(
        bind_once(_tokenize(right(gap, lit(_CONTEXT_CHARS))), build_trailing_patterns)
    )


def _bootstrap_patterns(
    docs: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame | None,
    config: BootstrapConfig,
) -> DataFrame:
    """Alternate between scoring patterns by their identifiers and identifiers by their patterns.

    A pattern's own contribution to an identifier is excluded when that identifier is counted for the same pattern, so
    no pattern can reinforce itself.
    """
    graph = _build_pattern_graph(docs, mentions, seeds, config)
    trusted_patterns = _score_patterns(
        graph.withColumn("belief", col("is_seed").cast("double")), config
    )
    trusted_count = 0
    for _ in range(1, config.passes):
        if trusted_count == (trusted_count := trusted_patterns.count()):
            break
        log_error_prob = coalesce(log1p(-config.decay * col("confidence")), lit(0.0))
        edges = graph.join(
            broadcast_if_small(trusted_patterns), "pattern", "left"
        ).withColumn("doubt", log_error_prob)
        entity_totals = edges.groupBy("entity").agg(F.sum("doubt").alias("all_doubt"))
        entity_confidence = when(col("is_seed"), 1.0).otherwise(
            -expm1(col("all_doubt") - col("doubt"))
        )
        trusted_patterns = _score_patterns(
            edges.join(broadcast_if_small(entity_totals), "entity").withColumn(
                "belief", entity_confidence
            ),
            config,
        )
    return trusted_patterns


def _score_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    support = F.round(F.sum("belief"), 9)
    scored = edges.groupBy("pattern").agg(
        support.alias("support"), (support / (count("*") + 1)).alias("confidence")
    )
    meets_thresholds = (col("support") >= config.min_support) & (
        col("confidence") >= config.min_confidence
    )
    return checkpoint(scored.filter(meets_thresholds))


def _build_pattern_graph(
    docs: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame | None,
    config: BootstrapConfig,
) -> DataFrame:
    """Return the distinct ``pattern, entity, is_seed`` edges for patterns that are frequent and selective enough."""
    edges = mentions.select(
        explode("patterns").alias("pattern"), "entity", "kind"
    ).groupBy("pattern", "entity")
    edges = checkpoint(
        edges.agg(
            count("*").alias("filled"),
            bool_or(col("kind") != "context").alias("is_seed"),
        )
    )
    frequent_patterns = edges.groupBy("pattern").agg(
        F.sum("filled").alias("filled"), count("*").alias("entities")
    )
    frequent_patterns = frequent_patterns.filter(col("entities") >= config.min_support)
    pattern_counts = frequent_patterns.join(
        _count_pattern_occurrences(docs, frequent_patterns), "pattern"
    )
    selective_patterns = pattern_counts.filter(
        col("filled") >= config.min_slot_share * col("count")
    ).select("pattern")
    graph = edges.join(broadcast_if_small(selective_patterns), "pattern")
    if seeds is not None:
        seed_entities = broadcast_if_small(
            seeds.select("entity", lit(True).alias("listed")).distinct()
        )
        graph = graph.join(seed_entities, "entity", "left").withColumn(
            "is_seed", expr("is_seed OR listed IS NOT NULL")
        )
    return checkpoint(graph.select("pattern", "entity", "is_seed"))


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count occurrences of ``patterns`` in the corpus. A Bloom filter keeps most other words out of the shuffle."""

    def build_all_patterns(words):
        return flatten(
            transform(words, lambda word, i: _build_patterns(get(words, i - 1), word))
        )

    ngrams = docs.select(
        explode_outer(bind_once(_tokenize(col("text")), build_all_patterns)).alias(
            "pattern"
        )
    )
    filtered = with_bloom_filter_flag(
        ngrams, col("pattern"), patterns.select("pattern"), "passes"
    ).filter("passes")
    return filtered.groupBy("pattern").count()


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(characters, sorted_spans, max_ends):
        def substring(start, end):
            positions = when(end > start, sequence(start, end - 1))
            return concat_ws(
                "", transform(positions, lambda position: characters[position])
            )

        def render_gap_and_tag(span, i):
            prev_max_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_max_end,
                concat(substring(prev_max_end, span["start"]), tag),
            )

        return concat_ws(
            "",
            transform(sorted_spans, render_gap_and_tag),
            substring(element_at(max_ends, -1), size(characters)),
        )

    def mask_sorted_spans(sorted_spans):
        max_ends = _prefix_scan(sorted_spans["end"], greatest)
        return bind_once(
            split(text, ""),
            lambda characters: bind_once(
                max_ends,
                lambda bound_ends: build_masked_text(
                    characters, sorted_spans, bound_ends
                ),
            ),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return bind_once(sort_array(sortable_spans), mask_sorted_spans)

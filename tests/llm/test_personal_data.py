"""Tests for PII detection and masking, using reference regexes. All addresses, numbers and keys are synthetic."""

import random
import re
from collections import Counter

from airshed.llm.personal_data import (
    BASE_PII_TYPES,
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    mask_personal_data,
)
from airshed.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


def base_spans(text: str | None) -> tuple:
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    search_text = text if re.search("[0-9@]", text or "") else ""
    candidates = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, search_text)
    )
    return tuple(
        (kind, *match.span())
        for kind, is_valid, match in candidates
        if is_valid(match[0])
    )


def test_base_pii_types_match_reference_regexes(session):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        "+",
        " ",
        "_",
        "🙂é",
        "\n",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "+1 (555) 010-0199",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "x.y@mail.example.org",
        "99999999999999999999.1.1.1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(300)),
    ]
    texts += [
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "é 10.0.0.1, " * 3000,
        "me@example.org",
        "me@example.org",
    ]
    ids = [None, None, 5, *range(len(texts) - 5), 5, 5]
    rows = find_personal_data(
        with_conflicting_columns(make_documents(session, texts, ids))
    ).collect()
    spans = Counter(
        (r.doc_id, r.text, tuple(tuple(s) for s in r.spans if s.kind in BASE_PII_TYPES))
        for r in rows
    )
    assert spans == Counter(zip(ids, texts, map(base_spans, texts)))


def make_chained_texts() -> list[str]:
    """Build texts that require multiple bootstrapping passes.

    Email addresses yield the "contact" pattern, which matches usernames. Those yield the "handle" pattern, which
    matches one final identifier.
    """
    lines = [f"Contact: person{n}@example.org" for n in range(80)]
    lines += [
        f"{prefix} user_{n}x" for n in range(8) for prefix in ("contact", "Handle =")
    ]
    lines += [f"the person{n}@example.net" for n in range(5)] + [
        f"model AB-{n}000" for n in range(8)
    ]
    lines += ['handle: "zz-99-top"', "the 4111111111111112"]
    return [
        f"{generate_prose(n, 300)} {line} {generate_prose(-n, 5)}"
        for n, line in enumerate(lines)
    ]


def test_learned_patterns_detect_unseen_identifier_formats(session):
    rows = find_personal_data(make_documents(session, make_chained_texts())).collect()
    context_matches = Counter(
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.kind == "context"
    )
    assert context_matches == Counter(
        {f"user_{n}x": 2 for n in range(8)} | {"zz-99-top": 1}
    )


def test_single_pass_learns_only_from_seeds(spark):
    seeds_df = create_small_df(
        spark, [(f"AB-{n}000",) for n in range(7)] + [(None,)], "entity string"
    )
    patterns_df = learn_patterns(
        make_documents(spark, make_chained_texts()), seeds_df, BootstrapConfig(passes=1)
    )
    assert to_multiset(
        patterns_df.filter("pattern NOT LIKE '% %'"), "pattern", "support"
    ) == {("contact", 80): 1, ("model", 7): 1}


def test_masking_replaces_only_pii_spans(spark):
    expected_by_input = {
        "é a@example.org, 🙂 10.0.0.1": "é [EMAIL], 🙂 [IP]",
        "+1 555 010 0199 or root@10.0.0.1!": "[PHONE] or [EMAIL]!",
        f'key = "{"0a" * 16}" 4111-1111-1111-1111': 'key = "[SECRET]" [CARD]',
        "Version 2.0 of 1999": "Version 2.0 of 1999",
    }
    docs = with_conflicting_columns(
        make_documents(spark, [*expected_by_input, *EDGE_CASE_TEXTS])
    )
    result = mask_personal_data(docs)
    assert result.columns == docs.columns
    assert to_multiset(result, "doc_id", "text") == Counter(
        enumerate([*expected_by_input.values(), *EDGE_CASE_TEXTS])
    )
    assert to_multiset(result.drop("text")) == to_multiset(docs.drop("text"))


def test_empty_input(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []

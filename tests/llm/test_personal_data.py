"""Test seed PII detection against reference regexes, and pattern bootstrapping from seed contexts.

All addresses, numbers and names are synthetic.
"""

import hashlib
import random
import re

import pytest

from tests.compare import to_multiset
from tests.llm.corpus import assert_preserves_extra_columns, table
from vitalmatch.llm.personal_data import SEED_KINDS, PersonalDataFinder
from vitalmatch.llm.queries import personal_data_spans, read_table
from vitalmatch.sources.literals import create_literal_df

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_seed_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PII_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = [
        *(
            "a.b@mail.example",
            "x@y",
            "_",
            "@",
            ".",
            "-",
            " ",
            " ",
            "+",
            "(",
            "é",
            "😀",
            "\n",
            "7",
        ),
        *(
            "192.0.2.1",
            "192.0.2.256",
            "0000001.2.3.4",
            "+1 (202) 555-0100",
            "+44 20 7946",
        ),
        *("4111 1111 1111 1111", "4111-1111-1111-1112", "30569309025904"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    rows = list(enumerate([*texts, None, "", " é ".join(texts * 5)]))
    rows += [*rows[:3], (None, "192.0.2.9"), (0, "the same id a@b.example")]
    result = PersonalDataFinder(rounds=0).find(table(spark, rows))
    detections = result.select("doc_id", "personal_data").collect()
    seeds = [
        (doc_id, tuple(s[:3] for s in spans if s.kind in SEED_KINDS))
        for doc_id, spans in detections
    ]
    assert to_multiset(seeds) == to_multiset(
        (doc_id, find_seed_spans(text)) for doc_id, text in rows
    )
    assert_preserves_extra_columns(result, "personal_data")


@pytest.mark.parametrize(("rounds", "n_discovered"), [(1, 4), (3, 5)])
def test_discovered_identifiers_bootstrap_new_patterns(spark, rounds, n_discovered):
    unseen = [
        "202 555 0171",
        "202-555-0172",
        "202.555.0173",
        "KX-55-0174",
        "MEMBER/0175",
    ]
    texts = [f"Please ring me on +1 202 555 01{n:02}." for n in range(40)]
    texts += [f"Please ring me on {value}." for value in unseen[:4]]
    texts += [f"My pager: {value}" for value in unseen]
    texts += [
        f"Part number {value} fits." for value in ("192.0.2.1", "AB-1234", "AB-1235")
    ] * 20
    finder = PersonalDataFinder(rounds=rounds, min_confidence=0.55)
    rows = finder.find(table(spark, list(enumerate(texts)))).collect()
    spans = [(row.text[s.start : s.end], s) for row in rows for s in row.personal_data]
    assert {value for value, span in spans if span.kind == "identifier"} == {
        *unseen[:n_discovered]
    }
    assert all(
        (span.confidence < 1) == (span.kind == "identifier") for _, span in spans
    )


def test_redaction_merges_overlapping_spans_and_handles_long_tokens(spark):
    long_tokens = "a" * 300_000 + " " + "1" * 300_000 + " " + "1.x" * 50_000
    expected = {
        "😀 a@b.example, +1 192.0.2.10 555!": "😀 [EMAIL], [PHONE]!",
        "chart ZQ-004711 and ZQ-004712": "chart [IDENTIFIER] and ZQ-004712",
        "é😀 192.0.2.1\n" * 3_000: "é😀 [IP]\n" * 3_000,
        f"{long_tokens} x@y{'.z' * 50_000}": f"{long_tokens} [EMAIL]",
        None: None,
        "": "",
    }
    known_ids = create_literal_df(spark, [("zq-004711",), (None,)], "chart string")
    result = PersonalDataFinder().redact(
        table(spark, list(enumerate(expected))), known_ids
    )
    assert sorted(result.select("doc_id", "text").collect()) == list(
        enumerate(expected.values())
    )
    assert_preserves_extra_columns(result, "redacted")


def test_job_reports_seed_spans_with_hashes_and_counts(spark, sample):
    docs = read_table(spark, sample, "documents")
    rows = personal_data_spans(spark, sample).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        seeds = [":".join(map(str, span)) for span in find_seed_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(seeds).encode()).hexdigest()
        assert re.findall(r"\b(?!identifier)[a-z]+:\d+:\d+", row.spans) == seeds
        assert all(
            row[f"n_{kind}"] == row.spans.count(f"{kind}:") for kind in SEED_KINDS
        )

"""Test automaton-based contamination detection against brute-force n-gram matching."""

import random
import re

import pytest

from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_equals_sql,
    assert_preserves_extra_columns,
    ascii_lower,
    prose,
    table,
)
from vitalmatch.llm.decontamination import find_contamination
from vitalmatch.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(text, items, width):
    ngram_index = {}
    for item_id, *fields in items:
        for words in filter(
            None, (re.findall(WORD_PATTERN, ascii_lower(field)) for field in fields)
        ):
            for start in range(max(len(words) - width, 0) + 1):
                ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                    item_id
                )
    words, hit_positions, matched_ids = (
        re.findall(WORD_PATTERN, ascii_lower(text)),
        set(),
        set(),
    )
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids.update(item_ids - {None})
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    hit_words = tuple(words[n] for n in sorted(hit_positions))
    return (
        len(words),
        len(hit_positions),
        hit_words,
        tuple(sorted(map(str, matched_ids))),
        is_contaminated,
    )


@pytest.mark.parametrize(("width", "automaton_bytes"), [(13, 1 << 20), (4, 1_500)])
def test_hits_match_brute_force_and_map_to_original_text(spark, width, automaton_bytes):
    rng = random.Random(12)
    questions = [
        prose(rng, n_words, "lo") for n_words in (12, 13, 14, 20, 21, 27, 40, 60)
    ]
    items = [
        (n + 5, question, prose(rng, 3, "zu")) for n, question in enumerate(questions)
    ]
    items += [
        items[0],
        (1, questions[7], None),
        (None, "lonely", ""),
        (2, "?!", "w" * 900),
    ]
    items += [(3, "echo " * 15, None)]

    def make_excerpt():
        words = rng.choice(rng.choice(items[:8])[1:]).split()[
            rng.choice([0, 0, 1, 5, 9]) :
        ]
        mixed_case = (
            rng.choice([word, word.title()]) for word in words[: rng.randint(11, 30)]
        )
        return "".join(word + rng.choice([" ", ", ", "_\n"]) for word in mixed_case)

    texts = [
        f"😀 {make_excerpt()}{prose(rng, rng.choice([0, 300]))} {make_excerpt()}"
        for _ in range(150)
    ]
    texts += [
        None,
        "",
        "lonely" + " x" * 19,
        "lonely" + " x" * 20,
        "w" * 900,
        "w" * 901,
    ]
    texts += ["echo " * 12, "echo " * 40, f"{prose(rng, 50_000)} {questions[1]}"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    result = find_contamination(
        table(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        width,
        item_text_cols=["question", "answer"],
        automaton_bytes=automaton_bytes,
    )

    def summarize_row(row):
        hit_text = " ".join(row.text[span.start : span.end] for span in row.hit_spans)
        hit_words = tuple(re.findall(WORD_PATTERN, ascii_lower(hit_text)))
        return (
            row.doc_id,
            row.n_words,
            row.n_hit,
            hit_words,
            tuple(row.item_ids),
            row.contaminated,
        )

    expected = [
        (doc_id, *brute_force_contamination(text, items, width))
        for doc_id, text in rows
    ]
    assert to_multiset(map(summarize_row, result.collect())) == to_multiset(expected)
    assert_preserves_extra_columns(result, "n_words")


def test_empty_benchmark_produces_no_hits(spark):
    benchmark = table(spark, [], "item_id int, text string")
    row = find_contamination(table(spark, [(1, "a b")]), benchmark).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_job_matches_reference_sql(spark, tiny):
    assert_equals_sql(spark, benchmark_contamination, tiny)

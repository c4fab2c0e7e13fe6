"""Test line and passage deduplication against brute-force reference implementations."""

import random
import re

from tests.compare import to_multiset
from tests.llm.corpus import assert_preserves_extra_columns, prose, table
from vitalmatch.llm.queries import read_table, texts_without_repeats
from vitalmatch.llm.repeats import remove_repeats


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def brute_force_unrepeated_words(texts, n_words):
    """Yield each text's words, excluding those in a previously seen ``n_words``-gram."""
    seen = set()
    for words in map(str.split, texts):
        repeated = set()
        for start in range(len(words) - n_words + 1):
            ngram = tuple(words[start : start + n_words])
            repeated.update(range(start, start + n_words) if ngram in seen else ())
            seen.add(ngram)
        yield [word for index, word in enumerate(words) if index not in repeated]


def test_keeps_only_first_occurrence_of_each_line(spark):
    rng = random.Random(7)
    lines = [prose(rng, rng.randint(3, 8), "lo") + " 😀" for _ in range(40)] + [""]
    formatters = (str, str.upper, lambda line: line.replace(" ", ",\t "))
    texts = [
        "".join(
            rng.choice(formatters)(line) + "\n"
            for line in rng.choices(lines, k=n_lines)
        )
        for n_lines in [*range(12)] * 4 + [5_000]
    ]
    rows = [(n, text, rng.randrange(3)) for n, text in enumerate(texts)] + [
        (None, texts[5], None)
    ]

    seen, expected = set(), []
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (row[2] is not None, row[2], row[0])
    ):
        deduplicated = ""
        for line in re.findall(r"[^\n]+\n+|\n+", text):
            words = tuple(line.replace(",", "").lower().split())
            deduplicated += "" if words and words in seen else line
            seen.add(words)
        expected.append((doc_id, deduplicated, len(text) - len(deduplicated)))
    expected += [row for row in expected if row[0] == 9] + [(99, None, 0)]

    docs_df = table(
        spark, [*rows, rows[9], (99, None, 0)], "doc_id long, text string, age int"
    )
    result = remove_repeats(docs_df, passage_words=None, rank_col="age")
    assert to_multiset(
        result.select("doc_id", "text", "n_removed_chars")
    ) == to_multiset(expected)
    assert_preserves_extra_columns(result, "removed")


def collect_deduplicated_texts(spark, rows, **options):
    result = remove_repeats(table(spark, list(rows)), **options)
    return [row.text for row in result.orderBy("doc_id").select("text").collect()]


def test_deduplicates_short_line_shared_by_many_documents(spark):
    texts = [f"page {n}\nAll rights reserved.\nend {n}" for n in range(6)]
    expected = [texts[0], *(f"page {n}\nend {n}" for n in range(1, 6))]
    assert collect_deduplicated_texts(spark, enumerate(texts)) == expected


def test_short_line_deduplication_depends_on_corpus_frequency(spark):
    texts = ["a\ntwice\nthrice\nthrice\n", "b\ntwice\nthrice\n", "c\nc\nd\nd\nd\n"]
    rows = [*enumerate(texts), (1, texts[1])]
    expected = ["a\ntwice\nthrice\n", "b\ntwice\n", "b\ntwice\n", "c\nc\nd\n"]
    assert collect_deduplicated_texts(spark, rows) == expected
    assert collect_deduplicated_texts(spark, rows, max_chance_count=1) == [
        expected[0],
        "b\n",
        "b\n",
        "c\nd\n",
    ]


def test_empties_duplicate_documents_regardless_of_line_length(spark):
    originals = ["Ka ro.", "lo ne\nri sa\n", "zu tu\nber", "zu tu", ":-)", "???", "---"]
    duplicates = ["Ka ro.", " LO NE\nri sa", ":-)"]
    assert (
        collect_deduplicated_texts(spark, enumerate(originals + duplicates))
        == originals + [""] * 3
    )


def test_removes_inline_passages_from_later_documents_only(spark):
    rng = random.Random(8)
    passages = [prose(rng, n_words, "zu") for n_words in [50] * 30 + [300]]
    texts = [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for passage in passages * 2]
    texts += [prose(rng, 20_000), "again " * 500]
    result = remove_repeats(table(spark, list(enumerate(texts))))
    rows = sorted(result.select("doc_id", "text", "removed").collect())
    assert [row.text for row in rows] == [
        remove_spans(texts[n], removed) for n, _, removed in rows
    ]
    assert [bool(row.removed) for row in rows] == [False] * 31 + [True] * 31 + [
        False,
        True,
    ]
    assert [row.text.split() for row in rows[:-1]] == list(
        brute_force_unrepeated_words(texts[:-1], 50)
    )
    assert rows[-1].text == "again " * 26


def test_removes_quotations_at_exact_word_boundaries(spark):
    rng = random.Random(9)
    words = prose(rng, 900, "zu").split()
    source_tokens = [word + rng.choice(" " * 15 + "\n") for word in words]

    def sample_quotation():
        start = rng.randrange(800)
        return "".join(source_tokens[start : start + rng.randint(50, 100)])

    repeated_passage = prose(rng, 60, "lo")
    texts = ["".join(source_tokens)] * 3
    texts += [
        f"{prose(rng, n)} {sample_quotation()} {prose(rng, 40)} {sample_quotation()}"
        for n in range(30)
    ]
    texts += [
        f"{prose(rng, 40)} {repeated_passage} {prose(rng, 40)} {repeated_passage} {prose(rng, 40)}"
    ]
    result = remove_repeats(table(spark, list(enumerate(texts))))
    actual_words = [
        text.split() for _, text in sorted(result.select("doc_id", "text").collect())
    ]
    assert actual_words == list(brute_force_unrepeated_words(texts, 50))


def test_handles_empty_input_and_blank_text(spark):
    assert remove_repeats(table(spark, [])).isEmpty()
    blank_rows = [(1, ""), (2, " \n"), (3, None)]
    assert (
        sorted(
            remove_repeats(table(spark, blank_rows)).select("doc_id", "text").collect()
        )
        == blank_rows
    )


def test_job_empties_duplicates_and_reports_offsets_into_original_text(spark, tiny):
    originals = dict(
        read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    seen = set()
    for doc_id, text, n_removed, removed in sorted(
        texts_without_repeats(spark, tiny).collect()
    ):
        original = originals.pop(doc_id)
        assert (text, n_removed) == (
            remove_spans(original, removed),
            len(original) - len(text),
        )
        assert original not in seen or not text.strip()
        seen.add(original)
    assert not originals

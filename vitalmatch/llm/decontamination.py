"""Benchmark contamination detection with an Aho-Corasick automaton (Aho and Corasick, 1975).

A document matches wherever it shares a word n-gram with a benchmark item. Indexing every n-gram
would store each word n times, so matching uses seed-and-extend instead. Each item is split into
seeds of half an n-gram, so that every n-gram fully contains at least one seed. The automaton finds
the seeds in a single scan, and the surrounding words are compared to verify an exact n-gram match.

The corpus is scanned once, without a shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import takewhile

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    elementwise_arrow_udf,
    text_of,
    with_struct_fields,
    join_results,
)
from vitalmatch.llm.spans import merge_intervals
from vitalmatch.operators.joins import union_all
from vitalmatch.sources.scratch import materialize, materialize_and_clean_up

# A word is a run of digits, letters and non-ASCII characters.
_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else 32 for byte in range(256)
).lower()
# Longer seeds are indexed by their suffix, which bounds the automaton's depth for any input.
_MAX_KEY_BYTES = 256

_SPANS_TYPE = "array<struct<start int, end int, first_word int, end_word int>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    automaton_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    Each of ``item_text_cols``, such as a question and its answer, yields n-grams of
    ``window_words`` words, or a single n-gram if it is shorter. A-Z is lowercased, and
    non-alphanumeric ASCII characters are delimiters. ``n_hit`` counts the document's words covered
    by a matching n-gram, and ``hit_spans`` gives their offsets in the original text. ``item_ids``
    lists the matched items as sorted strings. A document is contaminated if it has a match and its
    matches cover at least ``min_hit_percent`` of its words.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents get
    the same result, and duplicate items count once. An item with a null id can match but is
    omitted from ``item_ids``.

    An automaton uses about 80 bytes of memory per byte of text, so a benchmark larger than
    ``automaton_bytes`` is sharded across several automata, each with its own corpus scan. Sharding
    does not affect the result.
    """
    items = benchmark.select(
        F.col(item_id_col).cast("string").alias("item_id"),
        F.explode(F.array(*map(text_of, item_text_cols))).alias("text"),
    )
    n_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_shards = math.ceil(n_bytes / automaton_bytes)

    def scan_shards() -> DataFrame:
        texts = select_keyed_texts(docs, id_col, text_col)
        shard = F.pmod(F.xxhash64("*"), n_shards)
        scans = (
            _scan(
                F.col("text"), items.distinct().filter(shard == shard_id), window_words
            )
            for shard_id in range(n_shards)
        )
        shard_results = union_all(
            materialize(texts.select(*DOCUMENT_KEY, scan.alias("found")))
            for scan in scans
        )
        grouped = shard_results.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set("found").alias("parts")
        )
        return with_struct_fields(
            grouped, elementwise_arrow_udf(_combine, _RESULT_SCHEMA)(F.col("parts"))
        ).drop("parts")

    if n_shards <= 1:
        annotated = with_struct_fields(
            docs, _scan(text_of(text_col), items, window_words)
        )
    else:
        combined = materialize_and_clean_up(docs.sparkSession, scan_shards)
        annotated = join_results(docs, combined, id_col, text_col)
    meets_threshold = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    return annotated.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def _scan(text: Column, items: DataFrame, window_words: int) -> Column:
    """Return each text's match results. The caller must ensure ``items`` is safe to collect."""
    automaton = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.collect(), window_words)
    )
    return elementwise_arrow_udf(
        lambda value: _scan_text(value, automaton.value), _RESULT_SCHEMA
    )(text)


def _build_automaton(
    items: Iterable[tuple[str, str]], window_words: int
) -> ahocorasick.Automaton | None:
    """Build an automaton over all seeds, or return ``None`` if there are none.

    Each key maps to a list of ``(pattern, item_ids)`` pairs. A pattern holds a seed, its left
    context (reversed), its right context, and the number of context words that must also match.
    """
    patterns_by_key = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = tuple(_tokenize(text))
        window_len = min(window_words, len(words))
        seed_len = (window_len + 1) // 2 if len(words) > window_len else window_len
        context_len = window_len - seed_len
        for stop in range(seed_len, len(words) + 1, seed_len) if words else ():
            start = stop - seed_len
            seed = words[start:stop]
            left_context = words[max(start - context_len, 0) : start]
            pattern = (
                seed,
                left_context[::-1],
                words[stop : stop + context_len],
                context_len,
            )
            patterns_by_key[_join_and_pad(seed)[-_MAX_KEY_BYTES:]][pattern].add(item_id)
    if not patterns_by_key:
        return None
    automaton = ahocorasick.Automaton()
    for key, patterns in patterns_by_key.items():
        automaton.add_word(key.decode("latin-1"), list(patterns.items()))
    automaton.make_automaton()
    return automaton


def _scan_text(text: str, automaton: ahocorasick.Automaton | None) -> tuple:
    words, item_ids = _tokenize(text), set()
    normalized = _join_and_pad(words).decode("latin-1")
    is_hit = np.zeros(len(words), bool)
    stop = prev_offset = 0
    for offset, patterns in automaton.iter(normalized) if automaton else ():
        stop = stop + normalized.count(" ", prev_offset, offset)
        prev_offset = offset
        for (
            seed,
            left_context,
            right_context,
            context_len,
        ), pattern_item_ids in patterns:
            start = stop - len(seed)
            n_left = _common_prefix_length(
                left_context, reversed(words[max(start - context_len, 0) : start])
            )
            n_right = _common_prefix_length(
                right_context, words[stop : stop + context_len]
            )
            if (
                n_left + n_right >= context_len
                and start >= 0
                and tuple(words[start:stop]) == seed
            ):
                is_hit[start - n_left : stop + n_right] = True
                item_ids |= pattern_item_ids
    if not item_ids:
        return len(words), 0, [], []
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    runs = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    spans = [
        (word_offsets[first][0], word_offsets[end - 1][1], first, end)
        for first, end in runs
    ]
    return len(words), int(is_hit.sum()), spans, sorted(item_ids - {None})


def _combine(parts: Sequence[dict]) -> tuple:
    """Merge one text's per-shard results into the result a single automaton would produce."""
    spans = [span for part in parts for span in part["hit_spans"]]
    starts = {span["first_word"]: span["start"] for span in spans}
    ends = {span["end_word"]: span["end"] for span in spans}
    bounds = (
        np.array([span[name] for span in spans], int)
        for name in ("first_word", "end_word")
    )
    runs = np.column_stack(merge_intervals(*bounds)).tolist()
    return (
        parts[0]["n_words"],
        sum(end - first for first, end in runs),
        [(starts[first], ends[end], first, end) for first, end in runs],
        sorted({item_id for part in parts for item_id in part["item_ids"]}),
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: Sequence[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _common_prefix_length(left: Iterable[bytes], right: Iterable[bytes]) -> int:
    return sum(takewhile(bool, map(bytes.__eq__, left, right)))

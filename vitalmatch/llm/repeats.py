"""Hash-based deduplication of lines and passages across a corpus.

Each text is split into units, and each unit is normalized and hashed. Digests are grouped across
the corpus, the earliest occurrence of each is kept, and all others are removed from their texts.

The basic unit is the line. Line matching would miss a passage pasted mid-line, so each text also
yields overlapping word windows ("paragraphs") of half a passage's length. These are selected by
winnowing (Schleimer et al., 2003), so all copies of a passage yield the same paragraphs. This finds
every duplicate passage but not its exact boundaries, so a second pass checks every start position
around each match.

A short line may repeat by chance, which can only be determined from its corpus-wide count. Each
full text is also a unit, so duplicate documents are removed no matter how short their lines are.
"""

import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalmatch.llm.documents import DOCUMENT_KEY, select_keyed_texts, join_results
from vitalmatch.llm.spans import merge_intervals, merge_document_spans, replace_spans
from vitalmatch.llm.words import split_batches, hash_word_ranges, hash_words
from vitalmatch.operators.joins import join_summary
from vitalmatch.sources.scratch import materialize, materialize_and_clean_up


def remove_repeats(
    docs: DataFrame,
    min_line_words: int = 5,
    passage_words: int | None = 50,
    rank_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_chance_count: int = 2,
) -> DataFrame:
    """Remove duplicate content from the text and add ``removed`` and ``n_removed_chars``.

    ``removed`` lists the ``start`` and ``end`` of each removed span in the original text, including
    trailing whitespace. Units are compared by a 64-bit hash of their words, ignoring case, spacing
    and surrounding punctuation. Every later copy of a full text or a line is removed. The exception
    is a line of fewer than ``min_line_words`` words that occurs at most ``max_chance_count`` times
    in the corpus, which is treated as coincidental and kept; a count of 1 disables the exception.

    A sequence of at least ``passage_words`` words that occurred earlier anywhere is removed in
    full, and one of more than half that length may be; ``None`` compares only full lines and texts.
    Less than half a passage can remain at either end, but only if the earlier sequence was itself
    made up of duplicates.

    Occurrences are ordered by ascending ``rank_col``, then id, then offset, nulls first. Null and
    empty texts are unchanged, and long texts are not truncated. Rows with the same id and text are
    treated as one document with their minimum rank and get the same result.
    """
    if min_line_words < 1 or (passage_words is not None and passage_words < 2):
        raise ValueError(
            "min_line_words must be at least 1 and passage_words at least 2"
        )
    extra_cols = [F.col(rank_col).alias("rank")] if rank_col else []
    texts = select_keyed_texts(docs, id_col, text_col, *extra_cols)

    def find_duplicate_spans() -> DataFrame:
        units = _extract_units(
            texts,
            partial(
                _build_units,
                partial(_select_lines_and_anchors, min_line_words, passage_words),
            ),
            partial(_extract_short_lines_and_texts, min_line_words),
        )
        matches = _find_repeated_units(units.filter("NOT is_short")).union(
            _find_frequent_lines(units.filter("is_short"), max_chance_count)
        )
        if passage_words:
            matches = materialize(matches)
            spans = merge_document_spans(
                matches, F.bool_or("is_earliest").alias("has_earliest")
            )
            texts_with_spans = join_summary(texts, spans.hint("merge"), DOCUMENT_KEY)
            overlapping_units = _extract_units(
                texts_with_spans,
                partial(
                    _build_units, partial(_select_overlapping_paragraphs, passage_words)
                ),
            )
            matches = matches.union(_find_repeated_units(overlapping_units))
        return merge_document_spans(
            matches.filter("NOT is_earliest")
        ).withColumnRenamed("spans", "removed")

    docs_with_spans = join_results(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_duplicate_spans),
        id_col,
        text_col,
    )
    removed = F.coalesce("removed", F.array())
    n_chars = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    deduplicated_text = replace_spans(
        F.col(text_col), F.col("removed"), lambda _: F.lit("")
    )
    return docs_with_spans.withColumns(
        {
            text_col: deduplicated_text,
            "removed": removed,
            "n_removed_chars": n_chars.cast("long"),
        }
    )


class _TokenizedTexts(NamedTuple):
    """The words of a batch of concatenated texts. End offsets include trailing whitespace.

    Punctuation-only words share one value in ``hashes`` but are distinct in ``strict_hashes``.
    """

    hashes: np.ndarray
    strict_hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    texts: np.ndarray
    text_starts: np.ndarray


# Half-open ranges of word indices, as arrays of starts (inclusive) and stops (exclusive).
_WordRanges = tuple[np.ndarray, np.ndarray]
_RangeSelector = Callable[[_TokenizedTexts, pa.RecordBatch], _WordRanges]
_UnitExtractor = Callable[[_TokenizedTexts, pa.RecordBatch], tuple[np.ndarray, list]]


def _extract_units(texts: DataFrame, *extractors: _UnitExtractor) -> DataFrame:
    """Materialize the units from all extractors, which return text indices and unit columns."""
    passthrough_schema = texts.drop("text", "spans").schema
    unit_schema = StructType.fromDDL(
        "digest long, start int, end int, recurs boolean, is_short boolean"
    )
    schema = StructType([*passthrough_schema, *unit_schema])

    def extract_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = _tokenize_with_offsets(chunk["text"])
            for extractor in extractors:
                text_idx, unit_columns = extractor(words, chunk)
                documents = chunk.select(passthrough_schema.names).take(text_idx)
                yield pa.record_batch([*documents.columns, *unit_columns], schema.names)

    return materialize(texts.mapInArrow(extract_from_partition, schema))


def _find_repeated_units(units: DataFrame) -> DataFrame:
    """Return ``start``, ``end`` and ``is_earliest`` for every occurrence of a duplicated unit."""
    doc_key = F.struct(*DOCUMENT_KEY)
    earliest = (
        units.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            _first_occurrence(units, doc_key), (F.count("*") > 1) | F.bool_or("recurs")
        )
        .toDF("digest", "owner", "is_repeated")
        .filter("is_repeated")
    )
    duplicates = units.join(materialize(earliest), "digest")
    intra_doc_duplicates = units.filter("digest IS NULL").select(
        *DOCUMENT_KEY, "start", "end", F.lit(False)
    )
    is_earliest = (doc_key == F.col("owner")).alias("is_earliest")
    return duplicates.select(*DOCUMENT_KEY, "start", "end", is_earliest).union(
        intra_doc_duplicates
    )


def _find_frequent_lines(lines: DataFrame, max_chance_count: int) -> DataFrame:
    """Return every occurrence of short lines that appear more than ``max_chance_count`` times.

    Duplicate input rows are counted once.
    """
    occurrence = F.struct(*DOCUMENT_KEY, "start")
    earliest = (
        lines.groupBy("digest")
        .agg(
            _first_occurrence(lines, occurrence),
            F.count_distinct(occurrence) > max_chance_count,
        )
        .toDF("digest", "first", "is_frequent")
        .filter("is_frequent")
    )
    is_earliest = (occurrence == F.col("first")).alias("is_earliest")
    return lines.join(materialize(earliest), "digest").select(
        *DOCUMENT_KEY, "start", "end", is_earliest
    )


def _first_occurrence(units: DataFrame, position: Column) -> Column:
    """Return an aggregate for a group's first ``position``, ordered by rank and then position."""
    return F.min(
        F.struct(*{"rank"}.intersection(units.columns), position.alias("place"))
    )["place"]


def _extract_short_lines_and_texts(
    min_line_words: int, words: _TokenizedTexts, _: pa.RecordBatch
) -> tuple[np.ndarray, list]:
    """Build a unit for every occurrence of a short line and for every non-blank full text."""
    line_bounds = _run_boundaries(words.lines)
    text_bounds = _run_boundaries(words.texts)
    short_idx = np.flatnonzero(np.diff(line_bounds) < min_line_words)
    start_idx = np.append(line_bounds[short_idx], text_bounds[:-1])
    stop_idx = np.append(line_bounds[short_idx + 1], text_bounds[1:])
    is_line = np.arange(len(start_idx)) < len(short_idx)
    text_idx = words.texts[start_idx]
    digests = hash_word_ranges(words.strict_hashes, start_idx, stop_idx)
    text_offsets = words.text_starts[text_idx]
    return text_idx, [
        # Invert full-text digests so a single-line text does not collide with its own line.
        pa.array(np.where(is_line, digests, ~digests)),
        pa.array(
            np.where(is_line, words.starts[start_idx] - text_offsets, 0), pa.int32()
        ),
        pa.array(words.ends[stop_idx - 1] - text_offsets, pa.int32()),
        pa.repeat(False, len(text_idx)),
        pa.array(is_line),
    ]


def _select_lines_and_anchors(
    min_line_words: int,
    passage_words: int | None,
    words: _TokenizedTexts,
    _: pa.RecordBatch,
) -> _WordRanges:
    """Select lines of at least ``min_line_words`` words and the paragraphs chosen by winnowing."""
    bounds = _run_boundaries(words.lines)
    is_long = np.diff(bounds) >= min_line_words
    start_idx = bounds[:-1][is_long]
    stop_idx = bounds[1:][is_long]
    if not passage_words:
        return start_idx, stop_idx
    width = _paragraph_words(passage_words)
    anchors = _paragraph_starts(words, width, passage_words)
    return np.append(start_idx, anchors), np.append(stop_idx, anchors + width)


def _select_overlapping_paragraphs(
    passage_words: int, words: _TokenizedTexts, chunk: pa.RecordBatch
) -> _WordRanges:
    """Select every paragraph that overlaps a span of at least paragraph length.

    Paragraphs that are already fully marked for removal are skipped.
    """
    width = _paragraph_words(passage_words)
    spans = chunk["spans"].flatten()
    text_offsets = np.repeat(
        words.text_starts[:-1], pc.list_value_length(chunk["spans"]).to_numpy()
    )
    span_starts, span_stops = (
        np.searchsorted(words.starts, text_offsets + spans.field(field_name).to_numpy())
        for field_name in ("start", "end")
    )
    starts = np.arange(len(words.starts) - width + 1)
    starts = starts[words.texts[starts] == words.texts[starts + width - 1]]

    def count_covered_words(span_mask: np.ndarray) -> np.ndarray:
        n_opened, n_closed = (
            np.bincount(bounds[span_mask], minlength=len(words.starts) + 1).cumsum()
            for bounds in (span_starts, span_stops)
        )
        prefix_sums = np.append(0, np.cumsum(n_opened - n_closed))
        return prefix_sums[starts + width] - prefix_sums[starts]

    is_long = span_stops - span_starts >= width
    is_removed = ~spans.field("has_earliest").to_numpy(zero_copy_only=False)
    starts = starts[
        (count_covered_words(is_long) > 0) & (count_covered_words(is_removed) < width)
    ]
    return starts, starts + width


def _build_units(
    choose: _RangeSelector, words: _TokenizedTexts, chunk: pa.RecordBatch
) -> tuple[np.ndarray, list]:
    """Build a row for each unit's first occurrence in a text and null-digest rows for the rest."""
    start_idx, stop_idx = choose(words, chunk)
    digests = hash_word_ranges(words.hashes, start_idx, stop_idx)
    order = np.lexsort((start_idx, digests))
    digests = digests[order]
    start_idx = start_idx[order]
    stop_idx = stop_idx[order]
    starts = words.starts[start_idx]
    ends = words.ends[stop_idx - 1]
    is_first = np.diff(words.texts[start_idx], prepend=-1) != 0
    is_first[1:] |= digests[1:] != digests[:-1]
    unit_idx = np.cumsum(is_first) - 1
    # If a unit overlaps its own first occurrence, only the part after the overlap is a duplicate.
    clipped_starts = np.maximum(starts, ends[is_first][unit_idx])
    is_repeat = clipped_starts < ends
    repeat_starts, repeat_ends = merge_intervals(
        clipped_starts[is_repeat], ends[is_repeat]
    )

    starts = np.append(starts[is_first], repeat_starts)
    ends = np.append(ends[is_first], repeat_ends)
    text_idx = np.searchsorted(words.text_starts, starts, side="right") - 1
    null_digests = pa.nulls(len(repeat_starts), pa.int64())
    return text_idx, [
        pa.concat_arrays([pa.array(digests[is_first]), null_digests]),
        pa.array(starts - words.text_starts[text_idx], pa.int32()),
        pa.array(ends - words.text_starts[text_idx], pa.int32()),
        pa.array(np.bincount(unit_idx[is_repeat], minlength=len(starts)) > 0),
        pa.repeat(False, len(text_idx)),
    ]


def _tokenize_with_offsets(texts: pa.Array) -> _TokenizedTexts:
    """Split texts into words and compute their hashes and character offsets.

    Lowercasing and whitespace replacement map code points one-to-one, so the offsets are valid for
    the original texts.
    """
    text_starts = np.cumsum(np.append(0, pc.utf8_length(texts).to_numpy() + 1))
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[\t\v\f\r]", " ")
    lines = pc.split_pattern(normalized, "\n")
    tokens = pc.split_pattern(lines.flatten(), " ")
    lengths = pc.utf8_length(tokens.flatten()).to_numpy()
    is_word = lengths > 0
    starts = (np.cumsum(lengths + 1) - lengths - 1)[is_word]
    line_idx = pc.list_parent_indices(tokens).to_numpy()[is_word]
    text_idx = pc.list_parent_indices(lines).to_numpy()[line_idx]
    ends = np.minimum(
        np.append(starts, text_starts[-1])[1:], text_starts[text_idx + 1] - 1
    )
    hashes = hash_words(pc.ascii_trim(tokens.flatten(), string.punctuation))[is_word]
    # Punctuation-only words are trimmed to the empty string, which hashes to 0.
    strict_hashes = hashes.copy()
    punct_idx = np.flatnonzero(hashes == 0)
    strict_hashes[punct_idx] = hash_words(
        tokens.flatten().take(np.flatnonzero(is_word)[punct_idx])
    )
    return _TokenizedTexts(
        hashes, strict_hashes, starts, ends, line_idx, text_idx, text_starts
    )


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-2))


def _paragraph_words(passage_words: int) -> int:
    return passage_words // 2 + 1


def _paragraph_starts(
    words: _TokenizedTexts, width: int, passage_words: int
) -> np.ndarray:
    """Return the starts of the ``width``-word windows with the minimum hash in any full passage."""
    n_words = len(words.hashes)
    n_windows = passage_words - width + 1
    if n_words < passage_words:
        return np.empty(0, int)
    starts = np.arange(n_words - width + 1)
    hashes = hash_word_ranges(words.hashes, starts, starts + width)
    sentinel = np.iinfo(np.int64).min
    in_same_text = (
        words.texts[passage_words - 1 :] == words.texts[: n_words - passage_words + 1]
    )
    min_hashes = np.where(
        in_same_text, _sliding_extreme(np.minimum, hashes, n_windows), sentinel
    )
    padded = np.pad(min_hashes, n_windows - 1, constant_values=sentinel)
    return np.flatnonzero(hashes == _sliding_extreme(np.maximum, padded, n_windows))


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum of ``width`` values by doubling the window size."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = reducer(values[:-step], values[step:])
        window_size = window_size + step
    return values

"""Utilities for merging overlapping text spans and replacing them."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalmatch.llm.documents import DOCUMENT_KEY

_PAGE_LENGTH = 512


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals in memory and return the sorted starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_ends[gaps], max_ends[-1:]
    )


def merge_document_spans(spans: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Merge each document's ``start``/``end`` intervals into a sorted ``spans`` array.

    ``agg_exprs`` are aggregated over the rows of each merged span and added as extra span fields.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("n_gaps", F.count_if("follows_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "n_gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs)
    )
    span = F.struct(*merged.drop(*DOCUMENT_KEY, "n_gaps").columns)
    return merged.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted, disjoint ``spans`` in ``text`` with ``replacement(span)``.

    Spark resolves a character offset by scanning from the start of the string. Splitting the text
    into fixed-length pages first keeps the cost linear for long texts with many spans.
    """

    def get_previous_end(index: Column) -> Column:
        return F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))

    def rebuild(pages: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_page, last_page = (
                (offset / _PAGE_LENGTH).cast("int") for offset in (start, end)
            )
            page_text = F.array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return page_text.substr(start % _PAGE_LENGTH + 1, end - start)

        def build_segment(span: Column, index: Column) -> Column:
            return F.concat(
                slice_text(get_previous_end(index), span["start"]), replacement(span)
            )

        suffix = slice_text(get_previous_end(F.size(spans)), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_LENGTH}}}"), 0)
    # Wrap the pages in a single-element array so they are evaluated once, not once per span.
    return F.when(F.size(spans) > 0, F.transform(F.array(pages), rebuild)[0]).otherwise(
        text
    )

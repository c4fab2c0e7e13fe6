"""URL allow/block filtering by longest match against a broadcast trie.

The trie is keyed by a rule's host labels in reverse order, followed by its path segments. A single
traversal of a URL's host therefore reaches every rule for that host and its parent domains, so the
cost per URL does not grow with the number of rules and no shuffle is needed.
"""

import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    elementwise_arrow_udf,
    text_of,
    with_struct_fields,
    join_results,
)
from vitalmatch.operators.joins import union_all
from vitalmatch.sources.scratch import materialize, materialize_and_clean_up

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Reserved trie node keys. As integers, they cannot collide with host labels or path segments.
_PATHS, _ENTRIES = 0, 1
_OUTCOME_TYPE = "struct<host string, path string, rule string, verdict string>"


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, applied to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    url_col: str = "url",
    max_rules: int = 1_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the longest match) and ``verdict``.

    Ties go to the rule with the longer host, then to the block rule. If no rule matches the URL as
    written, ``rule`` is null. To prevent filter evasion, the verdict then comes from the normalized
    URL (no userinfo, port or trailing dot, and ``/`` for an empty path), or else ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rows are matched independently.

    ``max_rules`` limits the size of a trie. Longer rule lists are split across several tries, which
    are applied sequentially to the distinct URLs and give the same result.
    """
    if max_rules < 1:
        raise ValueError("max_rules must be at least 1")
    spark, rule_iter = pages.sparkSession, iter(rules)
    batches = iter(lambda: list(islice(rule_iter, max_rules)), [])
    first_batch = next(batches, [])
    second_batch = next(batches, [])
    if not second_batch:
        return with_struct_fields(
            pages, _best_match(spark, text_of(url_col), first_batch, default)["outcome"]
        )

    def match_in_batches() -> DataFrame:
        urls = materialize(select_keyed_texts(pages, url_col, url_col).distinct())
        matches = (
            _best_match(spark, F.col("text"), batch, default).alias("match")
            for batch in chain([first_batch, second_batch], batches)
        )
        batch_results = union_all(
            materialize(urls.select(*DOCUMENT_KEY, match)) for match in matches
        )
        return (
            batch_results.groupBy(*DOCUMENT_KEY)
            .agg(F.max("match").alias("best"))
            .select(*DOCUMENT_KEY, "best.outcome.*")
        )

    return join_results(
        pages, materialize_and_clean_up(spark, match_in_batches), url_col, url_col
    )


def _best_match(
    spark: SparkSession, urls: Column, rules: list[Rule], default: str
) -> Column:
    """Return each URL's ``outcome`` for one trie and a ``precedence`` to compare across tries."""
    if invalid_verdicts := {default, *(rule.verdict for rule in rules)} - {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {invalid_verdicts.pop()}"
        )
    trie = spark.sparkContext.broadcast(_build_trie(rules))

    def match_url(url: str) -> tuple[list[int], tuple[str, str, str | None, str]]:
        parts = _HOST_AND_PATH.search(url)
        host, path = (parts[1].translate(_LOWER_CASE), parts[2]) if parts else ("", "")
        if entry := max(_iter_matching_rules(trie.value, host, path), default=None):
            *precedence, verdict, rule = entry
            return [1, *precedence], (host, path, rule, verdict)
        normalized_host = host.rpartition("@")[2].partition(":")[0].rstrip(".")
        entries = _iter_matching_rules(trie.value, normalized_host, path or "/")
        *precedence, verdict, _ = max(entries, default=(default, None))
        return [0, *precedence], (host, path, None, verdict)

    return elementwise_arrow_udf(
        match_url, f"precedence array<int>, outcome {_OUTCOME_TYPE}"
    )(urls)


def _build_trie(rules: Iterable[Rule]) -> dict:
    """Build a nested-dict trie with sortable ``(*precedence, verdict, rule)`` entries."""
    root: dict = {}
    for verdict, host, path in rules:
        host, node = host.translate(_LOWER_CASE), root
        *segments, segment_prefix = path.split("/")
        for key in (*reversed(host.split(".")), _PATHS, *segments, _ENTRIES):
            node = node.setdefault(key, {})
        entries = node.setdefault(len(segment_prefix), {})
        entry = (
            len(host + path),
            len(host),
            int(verdict == BLOCK),
            verdict,
            host + path,
        )
        entries[segment_prefix] = max(entry, entries.get(segment_prefix, entry))
    return root


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in path.split("/"):
            if node is None:
                break
            # A rule's path may end mid-segment. These segment prefixes are indexed by length.
            for length, entries in node.get(_ENTRIES, {}).items():
                if entry := entries.get(segment[:length]):
                    yield entry
            node = node.get(segment)

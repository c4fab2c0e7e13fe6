"""Detect personal data (PII) with regexes, then bootstrap more from the surrounding context.

Valid emails, IP addresses, card numbers and phone numbers are the seeds. The words around them form
context patterns, such as ``call me _``. Patterns and the candidate identifiers they match form a
bipartite graph that is scored iteratively (Brin, 1998; Agichtein and Gravano, 2000): a pattern by
the fraction of its distinct values that are trusted, and a value by its highest-confidence accepted
pattern. Values discovered in one round provide support for further patterns in the next.

Only built-in DataFrame functions are used. Frequent patterns and values are used only as
aggregation and join keys, and each window partition is limited to one document's matches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalmatch.llm.documents import DOCUMENT_KEY, select_keyed_texts, join_results
from vitalmatch.llm.spans import merge_document_spans, replace_spans
from vitalmatch.operators.joins import join_summary
from vitalmatch.sources.scratch import materialize, materialize_and_clean_up

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# One regex per PII kind. Lookbehinds and possessive quantifiers keep matching linear in the text
# length and avoid recursion.
_PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    DISCOVERED_KIND: r"(?<![A-Za-z0-9._/-])(?=[A-Za-z._/-]*+[0-9])[A-Za-z0-9]++"
    r"(?:(?:[._/-]|(?<=[0-9]) (?=[0-9]))[A-Za-z0-9]++)*+",
}
_PREFILTER_PATTERN = "[0-9@]"
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class PersonalDataFinder:
    """Detects ``SEED_KINDS`` by regex and ``DISCOVERED_KIND`` by context.

    Matches of a regex are leftmost and non-overlapping, and substrings of a match that fails
    validation are not retried. An identifier must contain a digit, have at least ``min_length``
    characters and overlap no seed. A pattern's support is the summed confidence of its trusted
    values. It is accepted once its support reaches ``min_support`` and ``support / (n_values + 1)``
    reaches ``min_confidence``. The graph is scored up to ``rounds`` times.

    Null and empty texts have no matches, and long texts are not truncated. Duplicate rows get the
    same result, and duplicate values add no support.
    """

    rounds: int = 3
    min_support: float = 3
    min_confidence: float = 0.75
    min_length: int = 6
    id_col: str = "doc_id"
    text_col: str = "text"

    def find(self, docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """Add ``personal_data``: the ``kind``, ``start``, ``end`` and ``confidence`` of each span.

        Spans are ordered by start and then kind. ``known`` is a single-column DataFrame of
        additional seeds, such as a site's record numbers.
        """

        def collect_spans() -> DataFrame:
            span = F.struct(_kind_name().alias("kind"), "start", "end", "confidence")
            sorted_spans = F.sort_array(
                F.collect_list(F.struct("start", "kind", span.alias("span")))
            )
            spans = self._spans(docs, known)
            return spans.groupBy(*DOCUMENT_KEY).agg(
                sorted_spans["span"].alias("personal_data")
            )

        doc_spans = materialize_and_clean_up(docs.sparkSession, collect_spans)
        annotated = join_results(docs, doc_spans, self.id_col, self.text_col)
        return annotated.withColumn(
            "personal_data", F.coalesce("personal_data", F.array())
        )

    def redact(self, docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """Replace spans with placeholders such as ``[EMAIL]`` and list the spans in ``redacted``.

        Overlapping or adjacent spans are merged and take the first one's kind. Null texts stay null.
        """

        def build_merged_spans() -> DataFrame:
            first_kind = F.min_by(_kind_name(), F.struct("start", "kind")).alias("kind")
            merged = merge_document_spans(self._spans(docs, known), first_kind)
            return merged.withColumnRenamed("spans", "redacted")

        def to_placeholder(span: Column) -> Column:
            return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

        doc_spans = materialize_and_clean_up(docs.sparkSession, build_merged_spans)
        return join_results(docs, doc_spans, self.id_col, self.text_col).withColumns(
            {
                self.text_col: replace_spans(
                    F.col(self.text_col), F.col("redacted"), to_placeholder
                ),
                "redacted": F.coalesce("redacted", F.array()),
            }
        )

    def _spans(self, docs: DataFrame, known: DataFrame | None) -> DataFrame:
        """Return one row per mention of a seed or trusted identifier, with its ``confidence``."""
        mentions = materialize(
            self._mentions(select_keyed_texts(docs, self.id_col, self.text_col))
        )
        seeds = mentions.filter(_is_seed()).select("instance")
        if known is not None:
            seeds = seeds.union(known.toDF("value").select(_value_hash()))
        edges = mentions.select(
            "instance", F.explode("patterns").alias("pattern")
        ).distinct()
        return mentions.join(self._trusted(materialize(edges), seeds), "instance")

    def _trusted(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Return each trusted ``instance`` and its propagated ``confidence`` (1 for seeds)."""
        trusted = materialize(seeds.distinct().withColumn("confidence", F.lit(1.0)))
        is_supported = F.col("support") >= self.min_support
        is_accepted = is_supported & (F.col("share") >= self.min_confidence)
        prev_total = None
        for _ in range(self.rounds):
            if (total := trusted.groupBy().sum("confidence").first()[0]) == prev_total:
                break
            accepted = (
                edges.join(trusted, "instance", "left")
                .groupBy("pattern")
                .agg(F.sum("confidence"), F.sum("confidence") / (F.count("*") + 1))
                .toDF("pattern", "support", "share")
                .filter(is_accepted)
                # Quantize to multiples of 1/1024 so sums are exact in any aggregation order.
                .select(
                    "pattern",
                    (F.floor(F.col("share") * 1024) / 1024).alias("confidence"),
                )
            )
            extracted = join_summary(edges, accepted, ["pattern"]).select(
                "instance", "confidence"
            )
            max_scores = (
                trusted.union(extracted).groupBy("instance").agg(F.max("confidence"))
            )
            trusted = materialize(max_scores.toDF("instance", "confidence"))
            prev_total = total
        return trusted

    def _mentions(self, texts: DataFrame) -> DataFrame:
        """Return seeds and candidate identifiers that overlap no seed, with context patterns."""
        forward_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "kind")
        reverse_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
            F.desc("start"), "kind"
        )
        max_seed_end = F.max(F.when(_is_seed(), F.col("end"))).over(forward_window)
        next_seed_start = F.min(F.when(_is_seed(), F.col("start"))).over(reverse_window)
        overlaps = (max_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
        return (
            _find_pattern_matches(texts)
            .filter(_is_well_formed(self.min_length))
            .withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
            .filter(_is_seed() | ~F.col("overlaps"))
            .select(*DOCUMENT_KEY, "kind", "start", "end", _value_hash(), _patterns())
        )


def _find_pattern_matches(texts: DataFrame) -> DataFrame:
    """Return one row per regex match with its ``kind`` index, ``value``, offsets and context."""
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(regex), 0).alias("values"),
            F.split("text", regex).alias("gaps"),
        )
        for kind, regex in enumerate(_PII_PATTERNS.values())
    ]

    def add_context(value: Column, index: Column) -> Column:
        before = F.get("gaps", index)
        after = F.get("gaps", index + 1)
        return F.struct(
            index.alias("index"),
            value.alias("value"),
            (F.length(before) + F.length(value)).alias("advance"),
            F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(after, F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("index")
    return (
        texts.filter(F.col("text").rlike(_PREFILTER_PATTERN))
        .select(*DOCUMENT_KEY, F.inline(F.array(*matches_by_kind)))
        .select(*DOCUMENT_KEY, "kind", F.inline(F.transform("values", add_context)))
        .distinct()
        .repartition(*DOCUMENT_KEY)
        .withColumn("end", F.sum("advance").over(cumulative_window).cast("int"))
        .withColumn("start", F.col("end") - F.length("value"))
    )


def _is_well_formed(min_length: int) -> Column:
    kind = _kind_name()
    digits = F.regexp_replace("value", "[^0-9]", "")
    octets_valid = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        F.when(kind == "ip", octets_valid)
        .when(
            kind == "card",
            F.when(F.length(digits).between(14, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == DISCOVERED_KIND, F.length("value") >= min_length)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, luhn_value), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _patterns() -> Column:
    """Build the context patterns for a match, using ``_`` as a placeholder for its value."""
    before, after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    second_left, left = (F.try_element_at(before, F.lit(index)) for index in (-2, -1))
    right = F.get(after, 0)
    second_right = F.get(after, 1)
    space, placeholder = F.lit(" "), F.lit(" _ ")
    templates = (
        (left, placeholder),
        (second_left, space, left, placeholder),
        (left, placeholder, right),
        (placeholder, right, space, second_right),
    )
    return F.array_compact(F.array(*(F.concat(*parts) for parts in templates))).alias(
        "patterns"
    )


def _value_hash() -> Column:
    """Hash the value so that materialized intermediate results do not store it in plaintext."""
    return F.xxhash64(F.lower(F.col("value").cast("string"))).alias("instance")


def _is_seed() -> Column:
    return F.col("kind") < len(SEED_KINDS)


def _kind_name() -> Column:
    return F.lit(list(_PII_PATTERNS))[F.col("kind")]

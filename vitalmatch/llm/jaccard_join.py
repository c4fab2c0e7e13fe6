"""Exact Jaccard self-join on word shingles using the grouped prefix join (Bouros et al., 2012).

When shingles are sorted in a global order, rarest first, two similar sets must share a shingle in
their *prefixes*. The join prunes candidates in stages without losing any *link* (similar pair).

1. Deduplicate documents with identical shingles into a single set.
2. Prune sets whose prefix would contain only shingles unique to that set, as they cannot match.
3. Sort the shingles of the remaining sets. Sets with the same size and prefix form a *group*.
4. Partition the groups into *cells*. Each group is indexed in one cell (``is_host``) and probes
   every cell that indexes a shingle of its prefix.
5. Split cells into bounded tiles. Each tile filters group pairs, expands the candidates to their
   member sets and verifies those. It emits one row per set rather than one per pair.

When only connected components are needed, the sets in a skewed cell are first compared with one
tile row of its index side. Sets that this puts in the same component need not be compared with
each other, so a very large component takes linear work.

Shingles and sets are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalmatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_unique_documents,
    join_results,
)
from vitalmatch.llm.jaccard_tiles import LINK_SCHEMA, join_tile
from vitalmatch.llm.words import (
    split_batches,
    hash_word_ranges,
    hash_words,
    split_words,
)
from vitalmatch.operators.clusters import connected_components
from vitalmatch.operators.joins import join_summary
from vitalmatch.sources.scratch import materialize, materialize_and_clean_up

# Each set counts as at least this many shingles toward a tile's size, which caps the sets per tile.
_MIN_WEIGHT = 256
# A cell is skewed if its index side spans more than this many tile rows.
_SKEW_THRESHOLD_ROWS = 8
# Maximum number of 8-byte keys to broadcast for filtering texts. Above it, all texts are shuffled.
_MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all words of a shorter text. Null and blank texts have no shingles and
    never match, and long texts are not truncated. Duplicate rows are treated like any other exact
    duplicates. Each task holds about ``tile_shingles`` shingles per join side; this setting does
    not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tile_shingles: int = 1 << 17
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words be at least 1"
            )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` and ``n_links`` to every row.

        ``component_id`` is the minimum id in the row's connected component, including its own, and
        is null only if all of those ids are null. ``n_links`` counts the other rows directly linked
        to this one.
        """
        components = self._classes(docs, every_link=True).drop("is_first")
        return join_results(docs, components, self.id_col, self.text_col)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per connected component, choosing the smallest id (nulls last)."""
        representatives = self._classes(docs, every_link=False).filter("is_first")
        return select_unique_documents(
            docs, representatives, self.id_col, self.text_col
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _classes(self, docs: DataFrame, every_link: bool) -> DataFrame:
        texts = select_keyed_texts(docs, self.id_col, self.text_col)

        def compute_components() -> DataFrame:
            doc_sets = materialize(self._shingled(texts, share=0).drop("shingles"))
            sets = materialize(
                doc_sets.filter("size > 0")
                .groupBy("set_id", "size")
                .agg(
                    F.count("*").alias("n_copies"),
                    F.min(_document_sort_key()).alias("first"),
                )
            )
            sorted_sets = materialize(
                self._ordered(self._sets_with_partners(texts, sets))
            )
            find_links = self._links if every_link else self._connecting_links
            links = find_links(materialize(self._seats(sorted_sets)), sorted_sets)
            return _build_document_results(doc_sets, sets, materialize(links))

        return materialize_and_clean_up(docs.sparkSession, compute_components)

    def _shingled(self, texts: DataFrame, share: float) -> DataFrame:
        """Replace ``text`` with ``set_id``, ``size`` and a sample of its ``shingles``.

        ``share`` is the fraction of the hash range included in the sample.
        """
        width = self.shingle_words
        max_hash = min(int(share * 2**64) - 2**63, 2**63 - 1)

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                sets = list(_shingle_sets(chunk["text"], width))
                digests = np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64)
                sampled = pa.array(
                    [hashes[hashes <= max_hash] for hashes in sets],
                    pa.list_(pa.int64()),
                )
                yield (
                    chunk.drop_columns("text")
                    .append_column("set_id", pa.array(digests.view(np.int64)))
                    .append_column("size", pa.array(map(len, sets), pa.int64()))
                    .append_column("shingles", sampled)
                )

        added_fields = StructType.fromDDL(
            "set_id long, size long, shingles array<long>"
        )
        return texts.mapInArrow(
            shingle_batches, StructType([*texts.drop("text").schema, *added_fields])
        )

    def _sets_with_partners(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the full shingle sets, pruning those with too many unique shingles to match.

        Ruling out a set takes only slightly more than ``1 - threshold`` of its shingles, so only
        that part of the hash range is shuffled. Sets that the sample cannot rule out are kept.
        """
        unique_counts = (
            self._shingled(texts, share=1.5 * (1 - self.threshold))
            .select("set_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
            .filter("set_id = other")
            .groupBy("set_id")
            .agg(F.count("*").alias("n_private"))
        )
        candidates = (
            sets.join(unique_counts, "set_id", "left")
            .filter(
                F.col("size") - F.zeroifnull("n_private") >= _min_overlap(self._ratio)
            )
            .select("first.id", "first.version", "n_copies")
        )
        candidates = materialize(candidates)
        if candidates.count() <= _MAX_BROADCAST_KEYS:
            candidate_keys = F.broadcast(
                candidates.select(F.xxhash64(*DOCUMENT_KEY).alias("wanted"))
            )
            texts = texts.join(
                candidate_keys,
                F.xxhash64(*DOCUMENT_KEY) == F.col("wanted"),
                "left_semi",
            )
        candidate_texts = join_summary(texts, candidates, DOCUMENT_KEY).dropDuplicates(
            list(DOCUMENT_KEY)
        )
        return materialize(self._shingled(candidate_texts.drop(*DOCUMENT_KEY), share=1))

    def _ordered(self, sets: DataFrame) -> DataFrame:
        """Sort each set's ``shared`` shingles, rarest first, and add prefix lengths, group and cell.

        Shingles unique to a set sort first but cannot match, so they are dropped and the prefixes
        are shortened accordingly. The probe prefix (``n_probing`` shingles) finds smaller matching
        sets, while the shorter index prefix (``n_indexed``) suffices to be found by larger ones.
        """
        postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").count().filter("count > 1")
        bands = frequencies.select(
            "shingle", F.log2("count").cast("byte").alias("band")
        )
        shingle_lists = (
            postings.join(materialize(bands), "shingle")
            .groupBy("set_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("band", "shingle"))).alias(
                    "entries"
                )
            )
            .join(sets.drop("shingles"), "set_id")
        )
        ratio = self._ratio
        shared = F.col("entries.shingle")
        band = F.col("entries.band")
        n_probing = F.size(shared) - _min_overlap(ratio) + 1
        n_indexed = F.size(shared) - _min_overlap(2 * ratio / (1 + ratio)) + 1
        # Partition by the first shingle of the last indexed frequency band, which near-duplicates
        # usually share.
        cell_key_pos = (
            F.array_position(band, F.get(band, n_indexed - 1)).cast("int") - 1
        )
        return shingle_lists.filter(n_probing > 0).select(
            "set_id",
            "size",
            "n_copies",
            shared.alias("shared"),
            n_probing.alias("n_probing"),
            n_indexed.alias("n_indexed"),
            F.xxhash64("size", F.slice(shared, 1, n_probing)).alias("group_id"),
            F.get(shared, cell_key_pos).alias("cell"),
        )

    def _visits(self, sorted_sets: DataFrame) -> DataFrame:
        """Return the cells each group must probe for matches of equal or smaller size."""
        groups = sorted_sets.withColumn(
            "shared", F.slice("shared", 1, F.col("n_probing"))
        )
        groups = groups.dropDuplicates(["group_id"])
        inverted_index = (
            groups.filter("n_indexed > 0")
            .withColumn("shingle", F.explode(F.slice("shared", 1, F.col("n_indexed"))))
            .groupBy("shingle", "cell")
            .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
        )
        return (
            groups.select("group_id", "size", F.explode("shared").alias("shingle"))
            .join(inverted_index, "shingle")
            .filter("smallest <= size")
            .filter(F.col("largest") >= _min_overlap(self._ratio))
            .select("group_id", "cell")
            .distinct()
        )

    def _seats(self, sorted_sets: DataFrame) -> DataFrame:
        """Assign each set, with its ``weight``, to its index ``cell`` and every cell it probes."""
        sets = sorted_sets.withColumn(
            "weight", F.greatest(F.size("shared"), F.lit(_MIN_WEIGHT))
        )
        index_side = sets.filter("n_indexed > 0").withColumn("is_host", F.lit(True))
        probe_side = sets.drop("cell").join(self._visits(sorted_sets), "group_id")
        assignments = index_side.unionByName(
            probe_side.withColumn("is_host", F.lit(False))
        )
        return assignments.select("set_id", "weight", "cell", "is_host")

    def _grids(self, assignments: DataFrame) -> DataFrame:
        """Size the tile grid of each cell that has a candidate pair.

        The index side is split into ``n_rows`` buckets and the probe side into ``n_columns``.
        """

        def count_buckets(side_filter: Column) -> Column:
            n_required = F.ceil(
                F.sum(F.when(side_filter, F.col("weight"))) / self.tile_shingles
            )
            return F.least(n_required, F.count_if(side_filter))

        is_index_side = F.col("is_host")
        return (
            assignments.groupBy("cell")
            .agg(
                count_buckets(is_index_side),
                count_buckets(~is_index_side),
                F.min("set_id") < F.max("set_id"),
            )
            .toDF("cell", "n_rows", "n_columns", "has_two_sets")
            .filter("has_two_sets AND n_rows > 0 AND n_columns > 0")
            .drop("has_two_sets")
        )

    def _connecting_links(
        self, assignments: DataFrame, sorted_sets: DataFrame
    ) -> DataFrame:
        """Return enough links to produce the same connected components as the full join."""
        skewed_cells = self._grids(assignments).filter(
            F.col("n_rows") > _SKEW_THRESHOLD_ROWS
        )
        if skewed_cells.isEmpty():
            return self._links(assignments, sorted_sets)
        first_tile_row = join_summary(assignments, skewed_cells, ["cell"]).filter(
            "NOT is_host OR set_id % n_rows = 0"
        )
        initial_links = materialize(
            self._links(first_tile_row.select(assignments.columns), sorted_sets)
        )
        with_roots = assignments.join(
            _find_component_roots(initial_links), "set_id", "left"
        )
        largest_component_root = F.max(F.struct("count", "root"))["root"].alias("main")
        component_sizes = (
            with_roots.filter("is_host").groupBy("cell", "root").count().dropna()
        )
        largest_components = component_sizes.groupBy("cell").agg(largest_component_root)
        # Move the largest component's index side to a separate cell, probed only by sets outside
        # that component.
        in_largest = F.coalesce(F.col("root") == F.col("main"), F.lit(False))
        is_index_side = F.col("is_host")
        annotated = materialize(
            join_summary(with_roots, largest_components, ["cell"], "left")
        )
        unchanged = annotated.filter(~(is_index_side & in_largest))
        reassigned = annotated.filter(is_index_side == in_largest).withColumn(
            "cell", F.xxhash64("cell")
        )
        return initial_links.union(
            self._links(
                unchanged.union(reassigned).select(assignments.columns), sorted_sets
            )
        )

    def _links(self, assignments: DataFrame, sorted_sets: DataFrame) -> DataFrame:
        """Return one row per tile and linked set, with its local component root and link count."""
        is_index_side = F.col("is_host")

        def assign_buckets(is_partitioned: Column, count_col: str) -> Column:
            hash_bucket = F.array(F.pmod("set_id", count_col))
            all_buckets = F.sequence(F.lit(0), F.col(count_col) - 1)
            return F.explode(F.when(is_partitioned, hash_bucket).otherwise(all_buckets))

        tiles = (
            join_summary(assignments, self._grids(assignments), ["cell"])
            .join(sorted_sets.drop("cell"), "set_id")
            .withColumn("row", assign_buckets(is_index_side, "n_rows"))
            .withColumn("column", assign_buckets(~is_index_side, "n_columns"))
            .groupBy("cell", "row", "column")
        )
        ratio = self._ratio

        def process_tile(tile: pa.Table) -> pa.Table:
            return join_tile(tile, ratio)

        return tiles.applyInArrow(process_tile, LINK_SCHEMA)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words, offsets = split_words(texts)
    starts = np.arange(len(words))
    stops = np.minimum(starts + width, np.repeat(offsets[1:], np.diff(offsets)))
    hashes = hash_word_ranges(hash_words(words), starts, stops)
    for start, stop in pairwise(offsets.tolist()):
        shingles = np.sort(hashes[start:stop][: max(stop - start - width + 1, 1)])
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _min_overlap(share: Fraction) -> Column:
    """Compute ``ceil(size * share)`` using integer arithmetic."""
    numerator, denominator = share.as_integer_ratio()
    return F.expr(f"int((size * {numerator} + {denominator - 1}) div {denominator})")


def _document_sort_key() -> Column:
    return F.struct(F.isnull("id").alias("lacks_id"), *DOCUMENT_KEY)


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.select("set_id", "root")).toDF("set_id", "root")


def _build_document_results(
    doc_sets: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    with_roots = materialize(
        sets.join(_find_component_roots(links), "set_id", "left")
        .join(degrees, "set_id", "left")
        .select(
            "set_id",
            "first",
            F.coalesce("root", "set_id").alias("root"),
            (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    representative = F.coalesce("leader", _document_sort_key())
    return join_summary(
        doc_sets.distinct(),
        join_summary(with_roots, representatives, ["root"]),
        ["set_id"],
        "left",
    ).select(
        *DOCUMENT_KEY,
        F.col("size").alias("n_shingles"),
        representative["id"].alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (representative == _document_sort_key()).alias("is_first"),
    )

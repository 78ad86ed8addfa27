"""Detect benchmark contamination in documents using only built-in DataFrame functions.

A short item and a long document that contains it have near-zero Jaccard similarity, so the search uses
containment: the fraction of the item's shingles that also occur in the document. An item's smallest shingle
hashes are a random sample of its shingles, so the fraction of this MinHash sketch found in a document
estimates containment. Items are partitioned by size, and each partition has its own sketch length, minimum
hit count and minimum document length. Candidate pairs are then verified against the full shingle sets.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopgrid.llm.binomial import binomial_cdf
from stopgrid.llm.columns import (
    broadcast_if_small,
    select_id_and_text,
    skew_aware_join,
    let,
    spaced,
    text_or_empty,
    map_sliding_windows,
)
from stopgrid.sources.scratch import materialize

_WORD = r"[\p{L}\p{N}\p{M}]+"
_MIN_HITS = 2


@dataclass(frozen=True)
class SizePartition:
    """Search parameters for benchmark items in one size range."""

    sketch_length: int
    hits_needed: int
    shortest_document: int


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds documents containing at least a ``threshold`` fraction of an item's distinct ``width``-word shingles.

    Words are lowercased runs of letters and digits. Small items have no false negatives, because the sketch is
    longer than the number of shingles a match may lack. Larger items are missed with probability at most
    ``miss_chance``, and never when the document contains the whole item.
    """

    width: int = 5
    threshold: float = 0.5
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or self.miss_chance <= 0:
            raise ValueError(
                "width and miss_chance must be positive, and threshold above 0 and at most 1"
            )

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment`` per match.

        ``items`` must have ``item_id`` and ``text`` columns. Null texts and texts shorter than ``width`` words have
        no shingles and never match. Long texts are not truncated. Null ids pass through, duplicate rows on either
        side produce one match, and identical items with different ids are reported separately.
        """
        return self._verified(docs, items).drop("text_hash").distinct()

    def without_matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that match no item, preserving all columns."""
        contaminated = materialize(
            self._verified(docs, items).select("doc_id", "text_hash").distinct()
        )
        rows = docs.select(F.struct("*").alias("document"))
        join_condition = F.expr(
            "document.doc_id <=> doc_id AND xxhash64(string(document.text)) = text_hash"
        )
        return rows.join(
            broadcast_if_small(contaminated), join_condition, "left_anti"
        ).select("document.*")

    def partition(self, bit_length: int) -> SizePartition:
        """Return the search parameters for items whose shingle count has the given bit length."""
        min_size = 1 << bit_length - 1
        max_size = (1 << bit_length) - 1
        lossless_length = max_size - ceil(self._share * max_size) + _MIN_HITS
        approx_length = next(
            k
            for k in count(_MIN_HITS)
            if binomial_cdf(_MIN_HITS - 1, k, self.threshold) <= self.miss_chance
        )
        min_overlap = ceil(self._share * min_size)
        return SizePartition(
            min(lossless_length, approx_length),
            min(_MIN_HITS, min_overlap),
            min_overlap,
        )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _verified(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact containment meets the threshold.

        Candidates carry only numeric keys; item shingles are attached after the join with the document text.
        """
        docs = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
        index = materialize(self._index(items))
        candidate_docs = skew_aware_join(
            docs, materialize(self._candidates(docs, index)), "text_hash", "doc_id"
        )
        shingle_count = index.agg(F.sum(F.size("shingles"))).first()[0] or 0
        pairs = skew_aware_join(
            candidate_docs,
            index.select("item", "item_id", "shingles"),
            "item",
            "doc_id",
            shingle_count,
        )

        doc_shingles = let(
            _words(), lambda words: map_sliding_windows(words, self.width, spaced)
        )
        overlap = F.size(F.array_intersect(doc_shingles, "shingles")).cast("long")
        item_size = F.size("shingles").cast("long").alias("item_shingles")
        # Wrap in a generator so that pushdown of the filter below cannot evaluate the intersection twice.
        overlap = F.explode(F.array(overlap)).alias("shared_shingles")
        overlap_counts = pairs.select(
            "doc_id", "text_hash", "item_id", item_size, overlap
        )
        meets_threshold = f"shared_shingles * {self._share.denominator} >= item_shingles * {self._share.numerator}"
        return overlap_counts.filter(meets_threshold).selectExpr(
            "*", "shared_shingles / item_shingles AS containment"
        )

    def _index(self, items: DataFrame) -> DataFrame:
        """Compute each distinct item's shingles, sketch and size partition, with ``item`` as a surrogate key."""
        shingles = let(
            _words(),
            lambda words: F.array_distinct(
                map_sliding_windows(words, self.width, spaced)
            ),
        )
        shingled = (
            items.select("item_id", "text")
            .distinct()
            .select("item_id", shingles.alias("shingles"))
        )
        partitions = F.array(
            *(
                _partition_to_struct(self.partition(bit_length))
                for bit_length in range(1, 32)
            )
        )
        partitioned = shingled.filter("size(shingles) > 0").withColumn(
            "partition", F.element_at(partitions, F.length(F.bin(F.size("shingles"))))
        )
        hashes = F.sort_array(
            F.transform("shingles", lambda shingle: F.xxhash64(F.split(shingle, " ")))
        )
        sketch = F.slice(hashes, 1, F.col("partition.sketch_length"))
        return partitioned.withColumns(
            {"sketch": sketch, "item": F.monotonically_increasing_id()}
        )

    def _candidates(self, docs: DataFrame, index: DataFrame) -> DataFrame:
        """Return the (``text_hash``, ``item``) pairs with enough sketch hits.

        Hits from duplicate texts are combined before the shuffle.
        """
        sketches = index.select(
            "item", "partition.*", F.explode("sketch").alias("hash")
        )
        n_entries, max_hash = sketches.agg(F.count("*"), F.max("hash")).first()
        hashes = let(
            _words(), lambda words: map_sliding_windows(words, self.width, F.xxhash64)
        )
        hashed_docs = docs.select(
            "doc_id", "text_hash", F.explode(F.array(hashes)).alias("hashes")
        )
        probes = hashed_docs.selectExpr(
            "doc_id", "text_hash", "size(hashes) AS length", "explode(hashes) AS hash"
        )
        probes = probes.filter(F.col("hash") <= F.lit(max_hash))
        hits = skew_aware_join(probes, sketches, "hash", "doc_id", n_entries).filter(
            "length >= shortest_document"
        )
        hit_counts = hits.groupBy("text_hash", "item", "hits_needed").agg(
            F.count_distinct("hash").alias("hits")
        )
        return hit_counts.filter("hits >= hits_needed").select("text_hash", "item")


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)


def _partition_to_struct(partition: SizePartition) -> Column:
    return F.struct(
        *(F.lit(value).alias(name) for name, value in asdict(partition).items())
    )

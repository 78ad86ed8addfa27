"""Cluster near-duplicate documents using a multi-index Hamming join on b-bit MinHash signatures.

Similar texts have signatures that differ in at most ``radius`` symbols. When split into ``radius // 2 + 1``
chunks, two such signatures have a chunk that differs in at most one symbol (Norouzi et al., "Fast Search in
Hamming Space with Multi-Index Hashing", 2012). Each chunk is therefore indexed once per symbol with that symbol
omitted, so every pair within the radius shares a bucket. These pairs form candidate clusters, within which
matches are verified by exact Jaccard similarity on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopgrid.llm.batches import map_slices, pack
from stopgrid.llm.binomial import binomial_cdf
from stopgrid.llm.columns import broadcast_if_small, select_id_and_text, find_hot_keys
from stopgrid.llm.linking import LinkPredicate, connect_within_groups
from stopgrid.llm.minhash import SYMBOL, ShingleSets
from stopgrid.operators.keyed import get_hot_key_threshold, salted_join
from stopgrid.sources.scratch import materialize

_SHINGLES_PER_WEIGHT = 1024
_HOT_BUCKET_SAMPLE_SIZE = 100
# Buckets ranked below this cutoff by size hold too small a fraction of the rows to skew a shuffle.
_MAX_HOT_BUCKETS = 100_000
_SKETCHES_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false positive links. A pair exactly at the threshold falls outside the Hamming radius with
    probability at most ``miss_chance``, and more similar pairs far less often. Each task compares about
    ``2 * block_size`` texts at a time, or fewer if the texts are long.
    """

    width: int = 5
    threshold: float = 0.8
    signature_length: int = 120
    miss_chance: float = 1e-6
    block_size: int = 512

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @cached_property
    def radius(self) -> int:
        length = self.signature_length
        mismatch_prob = 1 - self.threshold
        valid_radii = (
            r
            for r in range(length)
            if 1 - binomial_cdf(r, length, mismatch_prob) <= self.miss_chance
        )
        return next(valid_radii, length)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum reachable id) and ``kept`` per document.

        Long texts are not truncated. Null texts and texts with no words are never linked. Rows with a null id are
        not linked either, and are kept with a null component. Rows that share an id are deduplicated to one row,
        represented by the text with the highest hash.
        """
        return self._classified(docs).select(
            "doc_id", "n_shingles", "component_id", "kept"
        )

    def without_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the row with the lowest id in each component, preserving all columns."""
        duplicates = self._classified(docs).filter("NOT kept OR n_rows > 1")
        duplicates = materialize(duplicates.select("doc_id", "text_hash", "kept"))
        rows = docs.select(
            F.struct("*").alias("document"),
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
        )
        deduplicated = rows.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
        if not (repeated_ids := duplicates.filter("kept")).isEmpty():
            repeated_rows = rows.join(
                broadcast_if_small(repeated_ids), ["doc_id", "text_hash"], "left_semi"
            )
            deduplicated = deduplicated.unionByName(
                repeated_rows.dropDuplicates(["doc_id"])
            )
        return deduplicated.select("document.*")

    def buckets(self, signatures: DataFrame) -> DataFrame:
        """Return one (``id``, ``bucket``) row per signature symbol, hashing its chunk with that symbol omitted."""
        length = self.signature_length
        n_chunks = self.radius // 2 + 1
        itemsize = SYMBOL.itemsize
        chunk = f"(symbol * {n_chunks} div {length})"
        start, stop = (
            f"int((({chunk} + {offset}) * {length} + {n_chunks - 1}) div {n_chunks})"
            for offset in (0, 1)
        )
        prefix = f"substring(signature, {start} * {itemsize} + 1, (symbol - {start}) * {itemsize})"
        suffix = f"substring(signature, (symbol + 1) * {itemsize} + 1, ({stop} - symbol - 1) * {itemsize})"
        symbols = signatures.selectExpr(
            "id", "signature", f"explode(sequence(0, {length - 1})) AS symbol"
        )
        return symbols.selectExpr(
            "id", f"xxhash64(symbol, {prefix}, {suffix}) AS bucket"
        )

    def _classified(self, docs: DataFrame) -> DataFrame:
        texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
        sketches = map_slices(texts, self._sketch, _SKETCHES_SCHEMA)
        surrogate_id = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
        by_id = sketches.withColumn("nameless", surrogate_id).groupBy(
            "doc_id", "nameless"
        )
        by_id = by_id.agg(
            F.max(F.struct(*sketches.columns[1:])).alias("sketch"),
            F.count("*").alias("n_rows"),
        )
        sketches = materialize(
            by_id.selectExpr(
                "doc_id", "coalesce(doc_id, nameless) AS salt", "n_rows", "sketch.*"
            )
        )

        # Keep the lowest id per distinct shingle set, so exact duplicates never reach the similarity join.
        is_linkable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
        canonical = F.min(
            F.struct(
                F.col("doc_id").alias("id"), "text_hash", "n_shingles", "signature"
            )
        )
        sets = (
            sketches.filter(is_linkable)
            .groupBy("digest")
            .agg(canonical.alias("set"), F.count("*").alias("copies"))
        )
        sets = materialize(sets.select("digest", "copies", "set.*"))
        roots = sets.join(self._roots(sets, texts), "id", "left").selectExpr(
            "digest", "coalesce(root, id) AS root"
        )

        sketches = sketches.withColumn("digest", F.when(is_linkable, F.col("digest")))
        hot_keys = [None, *find_hot_keys(sets, "digest", "copies")]
        with_roots = salted_join(sketches, roots, "digest", hot_keys, "salt", "left")
        component_id = F.coalesce("root", "doc_id")
        return with_roots.withColumns(
            {
                "component_id": component_id,
                "kept": component_id.eqNullSafe(F.col("doc_id")),
            }
        )

    def _roots(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``root`` of each set connected to a lower id. Only texts with a candidate match are shuffled."""
        bucket_members = materialize(self._merged_buckets(sets)).withColumn(
            "weight", F.lit(1)
        )
        signatures = sets.selectExpr("id", "signature AS payload")
        candidates = connect_within_groups(
            bucket_members, signatures, self._within_radius, self.block_size
        )

        members = (
            candidates.selectExpr("root AS group", "explode(array(id, root)) AS id")
            .distinct()
            .join(sets, "id")
        )
        weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)
        members = materialize(
            members.select("group", "id", "text_hash", weight.alias("weight"))
        )
        payloads = texts.toDF("id", "payload", "text_hash")
        payloads = payloads.join(
            broadcast_if_small(members), ["id", "text_hash"], "left_semi"
        ).dropDuplicates(["id"])
        return connect_within_groups(
            members.drop("text_hash"), payloads, self._similar, self.block_size
        )

    def _merged_buckets(self, sets: DataFrame) -> DataFrame:
        """Return ``group`` and ``id`` for the members of shared buckets.

        Near-duplicates share most of their buckets, so buckets with the same minimum id are merged into one group,
        which preserves every candidate pair. Hot buckets are detected by sampling and use their minimum sampled
        id, so they are never shuffled into a single partition.
        """
        hot_threshold = get_hot_key_threshold(sets)
        fraction = min(1.0, _HOT_BUCKET_SAMPLE_SIZE / hot_threshold)
        sampled = self.buckets(sets.sample(fraction, seed=0)).groupBy("bucket")
        sampled = sampled.agg(F.count("*").alias("size"), F.min("id").alias("pivot"))
        hot_buckets = (
            sampled.filter(F.col("size") > hot_threshold * fraction)
            .orderBy(F.desc("size"), "bucket")
            .limit(_MAX_HOT_BUCKETS)
        )
        buckets = self.buckets(sets).join(
            F.broadcast(hot_buckets.drop("size")), "bucket", "left"
        )
        buckets = buckets.selectExpr(
            "id", "pivot", "if(pivot IS NULL, bucket, xxhash64(bucket, id)) AS bucket"
        )

        min_id, max_id = (
            agg_fn("id").over(Window.partitionBy("bucket")) for agg_fn in (F.min, F.max)
        )
        group = F.coalesce("pivot", F.when(min_id < max_id, min_id))
        return (
            buckets.select(group.alias("group"), "id")
            .filter("group IS NOT NULL")
            .distinct()
        )

    def _sketch(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(docs["text"], self.width)
        row_offsets = np.arange(len(docs) + 1)
        sketch = {
            "n_shingles": sets.sizes,
            "digest": pack(sets.digests(), row_offsets),
            "signature": pack(sets.signatures(self.signature_length), row_offsets),
        }
        return pa.record_batch(
            {"doc_id": docs["doc_id"], "text_hash": docs["text_hash"], **sketch}
        )

    def _within_radius(self, signatures: pa.Array) -> LinkPredicate:
        symbols = np.frombuffer(b"".join(signatures.to_pylist()), SYMBOL).reshape(
            len(signatures), -1
        )
        return (
            lambda left, right: (symbols[left, None] != symbols[right]).sum(axis=2)
            <= self.radius
        )

    def _similar(self, texts: pa.Array) -> LinkPredicate:
        sets = ShingleSets.of(texts, self.width)
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        overlaps = sets.overlaps()
        adjacency = (
            overlaps * threshold.denominator
            >= (sets.sizes[:, None] + sets.sizes - overlaps) * threshold.numerator
        )
        return lambda left, right: adjacency[left[:, None], right]

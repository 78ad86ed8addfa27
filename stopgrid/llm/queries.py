"""Run each corpus operator on a folder's ``documents`` with production settings, replacing texts with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgrid.llm.columns import in_fold, text_or_empty
from stopgrid.llm.decontamination import ContainmentSearch
from stopgrid.llm.language_model import LanguageModel
from stopgrid.llm.line_dedup import drop_repeated_lines
from stopgrid.llm.near_duplicates import NearDuplicateDetector
from stopgrid.llm.packing import pack_documents
from stopgrid.llm.quality_classifier import MIN_QUALITY, QualityClassifier
from stopgrid.llm.quality_rules import apply_quality_rules
from stopgrid.llm.secret_scan import CANDIDATE_PATTERN, KNOWN_PATTERNS, scan_for_secrets
from stopgrid.llm.sharding import shuffle_into_shards
from stopgrid.llm.toxicity import ToxicityClassifier

SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count, so cannot be added incrementally."""
    return shuffle_into_shards(
        read_table(spark, folder).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of boilerplate lines dropped per document and the SHA-256 of the remaining text."""
    text_digest = F.sha2(F.coalesce("document.text", F.lit("")), 256).alias(
        "kept_sha256"
    )
    deduplicated = drop_repeated_lines(
        read_table(spark, folder).select("doc_id", "text")
    )
    return deduplicated.select("document.doc_id", "n_lines", "n_dropped", text_digest)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return (document, ``benchmark`` item) pairs where the document contains at least half of the item."""
    return ContainmentSearch().matches(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic text statistics and quality rule results."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(read_table(spark, folder)).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a language model trained on 90% of the corpus."""
    docs = read_table(spark, folder)
    held_out = in_fold(10, 0)
    model = LanguageModel.train(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(docs).select(*columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a toxicity classifier trained on 80% of the labels."""
    docs = read_table(spark, folder)
    held_out = in_fold(5, 0)
    model = ToxicityClassifier.train(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predictions(docs, held_out, model.score(spark), threshold=0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained on 75% of the labels."""
    docs = read_table(spark, folder)
    held_out = in_fold(4, 2)
    model = QualityClassifier.train(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _predictions(docs, held_out, model.score(spark), MIN_QUALITY)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 85%."""
    return NearDuplicateDetector(width=3, threshold=0.85).components(
        read_table(spark, folder)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, folder))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a SHA-256 of the known-pattern spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    known_spans = F.filter("spans", lambda span: span.kind != CANDIDATE_PATTERN.kind)
    return scan_for_secrets(read_table(spark, folder), whole_matches=True).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_PATTERNS),
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

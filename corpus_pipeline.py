"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing ``labels``
and ``benchmark``. All stages except the last preserve their input columns, regardless of name, and every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopgrid.llm.decontamination import ContainmentSearch
from stopgrid.llm.line_dedup import drop_repeated_lines
from stopgrid.llm.near_duplicates import NearDuplicateDetector
from stopgrid.llm.packing import pack_documents
from stopgrid.llm.quality_classifier import MIN_QUALITY, QualityClassifier
from stopgrid.llm.queries import read_table
from stopgrid.session import build_session
from stopgrid.sources.scratch import intermediates_removed, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset. Scores depend only on the text."""
    classifier = QualityClassifier.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score(spark) >= MIN_QUALITY)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and update ``n_chars``. Rows are kept even if their text becomes empty."""
    cleaned_df = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        length = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        length = F.when(F.col("n_dropped") > 0, length).otherwise(
            F.col("document.n_chars")
        )
        cleaned_df = cleaned_df.withColumn(
            "document", F.col("document").withField("n_chars", length)
        )
    return cleaned_df.select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the lowest id per cluster.

    Rows with no words or no id are never treated as duplicates.
    """
    return NearDuplicateDetector().without_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 25% of a benchmark item.

    Partial matches count because the item's other lines may have been removed as boilerplate.
    Null and empty texts never match.
    """
    return ContainmentSearch(threshold=0.25).without_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into 1024-token sequences. Null text is treated as empty."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    with intermediates_removed():
        run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()

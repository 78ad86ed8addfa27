"""Build a bounded sample of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopgrid.llm.columns import broadcast_if_small, select_id_and_text, text_or_empty
from stopgrid.sources.scratch import materialize


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents labelled 0 or 1.

    Labels are read from ``label_col`` in ``labels``. Sampling uses a hash of the id, so it is independent of row
    order. Null ids, other label values and labels with no matching document are ignored. Duplicate ids are
    reduced to one row with the maximum label and the maximum text.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    valid_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    sample = texts.join(
        broadcast_if_small(sampled_labels, rows=max_rows), "doc_id"
    ).groupBy("doc_id", "label")
    return materialize(sample.agg(F.max(text_or_empty()).alias("text")))

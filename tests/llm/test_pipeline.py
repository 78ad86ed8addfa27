from __future__ import annotations

import re

import numpy as np
import pytest

import corpus_pipeline
from stopgrid.llm.queries import read_table
from stopgrid.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_rows, words
from tests.support import collect_dict


def test_each_stage_consumes_previous_stage_output(spark, medium_feed, monkeypatch):
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    pieces_df = corpus_pipeline.run(spark, medium_feed)
    assert [df.dtypes for df in stage_dfs[:-1]] == [
        read_table(spark, medium_feed).dtypes
    ] * 4
    quality_filtered, line_deduped, doc_deduped, decontaminated = (
        collect_dict(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    labels = read_sample_rows(medium_feed, "labels", "doc_id", "quality")
    assert (
        np.mean([(doc_id in quality_filtered) == label for doc_id, label in labels])
        > 0.98
    )

    assert (
        line_deduped.keys() == quality_filtered.keys()
        and line_deduped != quality_filtered
    )
    assert stage_dfs[1].filter("n_chars != length(text)").isEmpty()

    non_blank_texts = [text for text in doc_deduped.values() if words(text)]
    assert doc_deduped.items() < line_deduped.items() and len(
        set(non_blank_texts)
    ) == len(non_blank_texts)

    benchmark_pattern = re.compile(
        "|".join(
            re.escape(text)
            for _, text in read_sample_rows(medium_feed, "benchmark", "item_id", "text")
        )
    )
    contaminated_ids = {
        doc_id for doc_id, text in doc_deduped.items() if benchmark_pattern.search(text)
    }
    assert (
        contaminated_ids
        and not contaminated_ids & decontaminated.keys()
        and len(doc_deduped) - len(decontaminated) < 2 * len(contaminated_ids)
    )

    assert {
        doc_id for (doc_id,) in pieces_df.select("doc_id").collect()
    } == decontaminated.keys()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd_rows", "no_rows"])
def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, small_feed, rows):
    docs_df = make_documents_df(spark, rows)
    *filtered_dfs, pieces_df = (
        stage(spark, docs_df, small_feed) for _, stage in corpus_pipeline.STAGES
    )
    assert [df.dtypes for df in filtered_dfs] == [docs_df.dtypes] * 4
    # None of these rows has a label, so the classifier filters them all out; one row is a duplicate.
    assert [len(df.collect()) for df in filtered_dfs] == [
        0,
        len(rows),
        len(set(rows)),
        len(rows),
    ]
    assert pieces_df.filter("start = 0").count() == len(rows)

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickloom.llm.tables import read_table
from clickloom.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)


@pytest.fixture
def stage_results(monkeypatch):
    """Capture the output of each pipeline stage, keyed by stage name."""
    results = {}

    def wrap_stage(name, stage):
        def run_stage(*args):
            results[name] = materialize(stage(*args), name)
            return results[name]

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return results


def ids_of(rows) -> set[int]:
    return {row.doc_id for row in rows.select("doc_id").collect()}


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, stage_results):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    quality_passed_ids, toxicity_passed_ids, deduplicated_ids, _ = map(
        ids_of, stage_results.values()
    )
    assert (
        quality_passed_ids > toxicity_passed_ids > deduplicated_ids == ids_of(packed_df)
    )
    texts_df = stage_results["near_duplicates"].select("text")
    assert texts_df.count() == texts_df.distinct().count()

    labels_df = read_table(spark, sample_dir, "labels")
    conditions = ("quality = 1 AND toxic = 0", "quality = 0", "toxic = 1")
    clean_ids, low_quality_ids, toxic_ids = (
        ids_of(labels_df.filter(condition)) for condition in conditions
    )
    assert len(clean_ids & toxicity_passed_ids) > 0.95 * len(clean_ids)
    assert len(low_quality_ids & quality_passed_ids) < 0.1 * len(
        low_quality_ids
    ) and len(toxic_ids & toxicity_passed_ids) < 0.35 * len(toxic_ids)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT]], ids=["empty", "odd"]
)
def test_stages_handle_empty_and_edge_case_input_without_labels(
    spark, tmp_path, stage_results, texts
):
    rows = [*enumerate(texts), *enumerate(texts), *[(None, text) for text in texts]]
    docs_df = with_conflicting_columns(
        documents(spark, rows),
        "score",
        "label",
        "fingerprint",
        "identity",
        "length",
        "ids",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels = {
        name: pa.array([], pa.int64()) for name in ("doc_id", "quality", "toxic")
    }
    pq.write_table(pa.table(empty_labels), Path(tmp_path, "labels.parquet"))

    for name, stage in corpus_pipeline.STAGES:
        output_df = stage(spark, docs_df, str(tmp_path))
        assert name == "packing" or (
            output_df.dtypes == docs_df.dtypes
            and output_df.exceptAll(docs_df).isEmpty()
        )
    counts = {name: output_df.count() for name, output_df in stage_results.items()}
    assert (counts["quality"], counts["toxicity"]) == (0, len(rows))
    assert counts["near_duplicates"] == (10 if rows else 0) and counts[
        "packing"
    ] >= len(rows)

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from kerbside.sources.versions import Versions
from tests.llm.made_up_corpus import EDGE_CASE_ROWS
from tests.made_up_tables import write_dataset

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def unlabelled(small, tmp_path_factory) -> str:
    items = pq.read_table(f"{small}/benchmark.parquet").to_pylist()
    return write_dataset(
        tmp_path_factory.mktemp("unlabelled"), small, labels=[], benchmark=items
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [("quality", 0), ("language", 5), ("near_duplicates", 3), ("decontamination", 0)],
)
def test_filter_stage_preserves_input_columns(
    spark, odd_docs, unlabelled, name, dropped
):
    docs = odd_docs.withColumn("lang", when(col("doc_id") > 5, "north"))
    filtered_df = STAGES[name](spark, docs, unlabelled)
    assert filtered_df.dtypes == docs.dtypes
    assert filtered_df.select("score", "kept").collect() == [("theirs",) * 2] * (
        len(EDGE_CASE_ROWS) - dropped
    )


def test_language_stage_without_labels_drops_only_texts_with_no_letters(
    spark, odd_docs, small
):
    docs = odd_docs.withColumn("lang", lit(None).cast("string"))
    assert STAGES["language"](spark, docs, small).count() == len(EDGE_CASE_ROWS) - 5


def test_packing_stage_includes_all_edge_case_rows(spark, odd_docs, small):
    assert STAGES["packing"](spark, odd_docs, small).filter("piece = 0").count() == len(
        EDGE_CASE_ROWS
    )


def test_resume_skips_completed_stages_unless_input_changes(
    spark, small, tmp_path, monkeypatch
):
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            if stage_calls == [0, 1]:
                raise OSError("stopped")
            return docs.filter(col("doc_id") != doc_id)

        return str(doc_id), stage

    def run_and_count():
        results = corpus_pipeline.run_or_resume_stages(
            spark, input_dir, str(tmp_path / "work")
        )
        return [df.count() for df in results.values()]

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_drop_stage, range(3))))
    docs = [{"doc_id": doc_id} for doc_id in range(6)]
    input_dir = write_dataset(tmp_path, small, documents=docs, labels=[], benchmark=[])
    with pytest.raises(OSError, match="stopped"):
        run_and_count()
    assert run_and_count() == run_and_count() == [5, 4, 3] and stage_calls == [
        0,
        1,
        1,
        2,
    ]

    path = f"{input_dir}/documents.parquet"
    pq.write_table(pq.read_table(path)[:4], path)
    assert run_and_count() == [3, 2, 1] and stage_calls[4:] == [0, 1, 2]


def test_pipeline_handles_empty_corpus(spark, small, tmp_path):
    input_dir = write_dataset(tmp_path, small, documents=[], labels=[], benchmark=[])
    corpus_pipeline.main([input_dir, str(tmp_path / "output")])
    assert Versions(spark, str(tmp_path / "output")).read("sequences").isEmpty()

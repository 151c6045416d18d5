"""Test the corpus pipeline's stage filtering, edge-case handling and recovery from failure."""

import random
import subprocess
import sys
from pathlib import Path

import pytest

import corpus_pipeline
from tenura.sources.warehouse import Warehouse
from tests.llm.corpus import (
    run_corpus_sql,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset, stopping, collect_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_pipeline_filters_documents_and_resumes_after_failure(spark, large, target):
    with stopping(at_write=2):
        corpus_pipeline.run(spark, large, target)
    result_df = corpus_pipeline.run(spark, large, target)
    assert len(list(Path(target, "quality").iterdir())) == 1
    tables = [run_corpus_sql(large, "FROM documents")]
    tables += [
        Warehouse(spark, target).read(name).toArrow()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for before, after in zip(tables, tables[1:]):
        assert after.schema.names == before.schema.names
        assert set(collect_tuples(after)) < set(collect_tuples(before))
    _, quality_ids, non_toxic_ids, deduplicated_ids, mixed_ids = (
        set(table["doc_id"].to_pylist()) for table in tables
    )
    labels = collect_tuples(
        run_corpus_sql(large, "SELECT doc_id, quality, toxic FROM labels")
    )
    low_quality_ids, toxic_ids, clean_ids = (
        {row[0] for row in labels if row[1:] == label}
        for label in [(0, 0), (1, 1), (1, 0)]
    )
    assert len(low_quality_ids & quality_ids) <= 0.02 * len(low_quality_ids)
    assert len(toxic_ids & non_toxic_ids) <= 0.1 * len(toxic_ids)
    assert len(clean_ids & non_toxic_ids) >= 0.99 * len(clean_ids)
    assert len(set(tables[3]["text"].to_pylist())) == len(deduplicated_ids)
    assert {
        doc_id for (doc_id,) in collect_tuples(result_df.select("doc_id"))
    } == mixed_ids


@pytest.mark.parametrize("filled", [True, False])
def test_stages_preserve_columns_for_edge_case_rows_and_empty_input(
    spark, tmp_path, target, filled
):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(rng, 50)) for doc_id in range(40)
    ]
    rows = [(*row, rng.choice(["en", None]), rng.choice(["web", None])) for row in rows]
    documents_df = make_documents(spark, rows * filled, DOCUMENT_SCHEMA)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    make_documents(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path), target).isEmpty() != filled
    warehouse = Warehouse(spark, target)
    assert collect_multiset(warehouse.read("toxicity")) == collect_multiset(
        documents_df
    )
    assert warehouse.read("near_duplicates").count() == (len(rows) - 2) * filled
    assert collect_multiset(warehouse.read("mixing")) <= collect_multiset(documents_df)


def test_cli_help_lists_corpus_jobs():
    root = Path(corpus_pipeline.__file__).parent
    result = subprocess.run(
        [sys.executable, "-m", "tenura.llm", "--help"],
        capture_output=True,
        text=True,
        cwd=root,
    )
    assert result.returncode == 0 and "near_duplicate_classes" in result.stdout

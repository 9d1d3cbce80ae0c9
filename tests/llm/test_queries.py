"""Tests for the queries and the pipeline on the sample tables plus synthetic edge-case rows."""

import os
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kitchenwatch.llm import queries, statements
from kitchenwatch.runtime import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, run_sql, with_conflicting_columns
from tests.support import assert_same_table

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS[:-1], start=1)
    ],
    "labels": [{"doc_id": -1}, {"quality": 1, "toxic": 1}],
    "pages": [{"page_id": -1}, {"page_id": -2, "url": "HTTP://WWW.Example.com/en/?a"}],
    "benchmark": [{"item_id": -1}],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"]) / "sf0.01" / f"{name}.parquet"
        )
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.near_copy_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.url_verdicts, statements.URL_RULES_SQL),
        (queries.language_model_scores, statements.UNIGRAM_SCORES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_exact_columns_match_reference_sql(spark, folder, query, sql):
    expected = run_sql(folder, sql)
    assert_same_table(
        query(spark, folder).select(*expected.schema.names).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_held_out_labels_are_predicted(
    spark, folder, query, label, folds, fold, threshold
):
    scored = query(spark, folder).toPandas()
    assert len(scored) == len(run_sql(folder, "FROM documents"))
    assert scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= threshold)).all()
    fold_ids = scored.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds
    )
    assert (scored.held_out == (fold_ids == fold)).all()
    held_out = scored[scored.held_out].merge(
        run_sql(folder, "FROM labels").to_pandas().dropna()
    )
    assert (
        (held_out.predicted == held_out[label]).groupby(held_out[label]).mean() > 0.8
    ).all()


def test_held_out_languages_are_predicted(spark, folder):
    labels = run_sql(
        folder, "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL"
    )
    held_out = (
        queries.detect_document_languages(spark, folder).where("held_out").toPandas()
    )
    assert held_out.merge(labels.to_pandas()).eval("lang == lang_pred").mean() > 0.98


def test_finds_benchmark_items_copied_into_documents(spark, folder):
    expected_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    actual = queries.find_benchmark_passages(spark, folder).select("doc_id", "item_id")
    assert_same_table(actual.toArrow(), run_sql(folder, expected_sql))


def test_each_source_is_within_half_a_document_of_its_target(spark, folder):
    mixed = queries.compute_source_mix(spark, folder).toArrow()
    sizes = run_sql(folder, statements.DOCUMENT_SIZES_SQL)
    assert_same_table(mixed.select(sizes.schema.names), sizes)
    rows = mixed.to_pandas()
    by_source = rows.groupby("source", dropna=False)
    targets = by_source.target.max()
    limits = 2 * by_source["size"].sum()
    assert (rows.taken <= 2 * rows["size"]).all()
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert targets.sum() == pytest.approx(1.5 * rows["size"].sum())
    weights = ([5, 2, 1] * len(targets))[: len(targets)]
    quota_per_weight = (targets / weights).max()
    expected = [
        min(quota_per_weight * weight, limit) for weight, limit in zip(weights, limits)
    ]
    assert targets.tolist() == pytest.approx(expected)


def test_each_pipeline_stage_produces_expected_output(spark, folder):
    docs = with_conflicting_columns(queries.read_table(spark, folder, "documents"))
    columns, ids_by_stage = docs.columns, {}
    docs = docs.union(docs.where("doc_id % 100 = 1"))
    for stage_name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, folder))
        assert docs.columns == columns + ["epoch"] * (stage_name == "mixing")
        ids_by_stage[stage_name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    def query_stage_ids(stage_name: str, sql: str) -> list[int]:
        setup_sql = f"CREATE TEMP TABLE given AS FROM documents WHERE doc_id IN {tuple(ids_by_stage[stage_name])};"
        result = run_sql(folder, setup_sql + sql.replace("documents", "given"))
        return sorted(result["doc_id"].to_pylist())

    labels = run_sql(folder, "FROM labels").to_pandas().dropna()
    retention_rate = (
        labels.doc_id.isin(ids_by_stage["quality"]).groupby(labels.quality).mean()
    )
    assert retention_rate[0] < 0.1 < 0.98 < retention_rate[1]
    exact_dedup_sql = f"FROM ({statements.EXACT_DUPLICATES_SQL}) WHERE kept"
    assert ids_by_stage["exact_dedup"] == query_stage_ids("quality", exact_dedup_sql)
    near_dedup_sql = (
        f"FROM ({statements.NEAR_DUPLICATE_GROUPS_SQL}) WHERE doc_id = component_id"
    )
    assert ids_by_stage["near_dedup"] == query_stage_ids("exact_dedup", near_dedup_sql)
    decontamination_sql = (
        "FROM documents d ANTI JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert ids_by_stage["decontamination"] == query_stage_ids(
        "near_dedup", decontamination_sql
    )
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert docs.select("doc_id", "epoch").distinct().count() == len(
        ids_by_stage["mixing"]
    )
    assert len(ids_by_stage["mixing"]) == pytest.approx(
        1.5 * len(ids_by_stage["decontamination"]), rel=0.1
    )


def test_pipeline_runs_on_empty_tables(spark, folder, tmp_path):
    for name in EDGE_CASE_ROWS:
        empty_table = pq.read_schema(f"{folder}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

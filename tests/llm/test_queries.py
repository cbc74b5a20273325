"""Tests for the corpus jobs and pipeline on sample and empty tables."""

import html
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from seafret.jobs import get_module_jobs
from seafret.llm import queries
from seafret.llm.statements import build_sql_statement
from seafret.llm.tables import read_table, materialise
from tests.comparison import assert_same_rows
from tests.llm.corpus import words_of

TABLES = ("documents", "labels", "pages", "embeddings")
JOBS = get_module_jobs(queries)


def run_concurrently(spark, jobs, data_dir):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for name, job in jobs.items()
        }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    return run_concurrently(spark, JOBS, sample_dir)


@pytest.fixture(scope="module")
def empty_result(spark, sample_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        pq.write_table(table(sample_dir, name)[:0], empty_dir / f"{name}.parquet")
    return run_concurrently(
        spark, JOBS | {"pipeline": corpus_pipeline.run}, str(empty_dir)
    )


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def index_by_id(arrow_table):
    return {row[arrow_table.column_names[0]]: row for row in arrow_table.to_pylist()}


@pytest.mark.parametrize("name", [*JOBS, "pipeline"])
def test_empty_tables_produce_no_rows(empty_result, name):
    assert empty_result(name).num_rows == 0


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "near_duplicate_embeddings", "url_verdicts"]
)
def test_job_matches_reference_sql(result, sample_dir, name):
    with duckdb.connect() as connection:
        for source in TABLES:
            connection.execute(
                f"CREATE VIEW {source} AS FROM '{sample_dir}/{source}.parquet'"
            )
        assert_same_rows(
            result(name), connection.sql(build_sql_statement(name)).to_arrow_table()
        )


def test_page_texts_match_article_content(result, sample_dir):
    actual = index_by_id(result("page_texts"))
    for page_id, page in index_by_id(table(sample_dir, "pages")).items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (actual[page_id]["text"], actual[page_id]["n_chars"]) == (
            text,
            len(text),
        )


def test_license_is_detected_iff_document_has_notice(result, sample_dir):
    docs = index_by_id(table(sample_dir, "documents"))
    ids_with_notice = {
        doc_id
        for doc_id, doc in docs.items()
        if re.search("(?i)license|rights reserved", doc["text"])
    }
    assert {
        doc_id
        for doc_id, row in index_by_id(result("document_licenses")).items()
        if row["license"]
    } == ids_with_notice


def test_sampled_source_sizes_approximate_targets(result):
    rows = result("source_mix").to_pylist()
    sampled_sizes = defaultdict(int)
    for row in rows:
        assert row["taken"] <= 3 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert targets["src0"] == pytest.approx(2.5 * targets["src1"])
    assert targets["src0"] == pytest.approx(5 * targets["src10"])
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_language_model_beats_baseline_on_held_out_documents(result):
    rows = [
        row for row in result("language_model_scores").to_pylist() if row["held_out"]
    ]
    assert (
        0
        > sum(row["score"] for row in rows)
        > 0.95 * sum(row["base_score"] for row in rows)
    )


def test_classifiers_agree_with_held_out_labels(result, sample_dir):
    scores = index_by_id(result("toxicity_scores"))
    verdicts = index_by_id(result("quality_verdicts"))
    labels = {
        doc_id: row
        for doc_id, row in index_by_id(table(sample_dir, "labels")).items()
        if scores[doc_id]["held_out"]
    }
    confusion_matrix = Counter(
        (row["toxic"], scores[doc_id]["predicted"]) for doc_id, row in labels.items()
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] and confusion_matrix[
        0, 1
    ] <= 0.03 * len(labels)
    eligible_ids = [doc_id for doc_id in labels if not verdicts[doc_id]["base_failed"]]
    assert [verdicts[doc_id]["kept"] for doc_id in eligible_ids] == [
        labels[doc_id]["quality"] == 1 for doc_id in eligible_ids
    ]


def test_each_stage_processes_previous_stage_output(spark, result, sample_dir):
    """The input includes duplicate rows, all-null rows and column names the stages also use."""
    docs = read_table(spark, sample_dir, "documents")
    null_rows_df = spark.range(2).select()
    docs = docs.union(docs.filter("doc_id < 50")).unionByName(
        null_rows_df, allowMissingColumns=True
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "key", "row", "unit", "size", "piece"], lit(1))
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, sample_dir))
        assert docs.columns == columns or name == "packing"
        representatives = docs.filter("piece = 0") if name == "packing" else docs
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in representatives.select("doc_id").collect()
        )

    non_toxic_ids = {
        doc_id
        for doc_id, row in index_by_id(result("toxicity_scores")).items()
        if not row["predicted"]
    }
    passing_ids = non_toxic_ids & {
        doc_id
        for doc_id, row in index_by_id(result("quality_verdicts")).items()
        if row["kept"]
    }
    components = index_by_id(result("near_duplicate_documents"))
    docs_by_id = index_by_id(table(sample_dir, "documents"))
    representatives = {
        components[doc_id]["component_id"]: doc_id
        for doc_id in sorted(passing_ids, reverse=True)
    }
    assert (
        set(ids_by_stage["toxicity"]) == non_toxic_ids | {None}
        and set(ids_by_stage["quality_rules"]) == passing_ids
    )
    assert ids_by_stage["near_duplicates"] == Counter(representatives.values())

    def count_words(stage):
        return sum(
            len(words_of(docs_by_id[doc_id]["text"]))
            for doc_id in ids_by_stage[stage].elements()
        )

    assert set(ids_by_stage["source_mixing"]) < set(ids_by_stage["near_duplicates"])
    assert 1 < max(ids_by_stage["source_mixing"].values()) <= 3
    assert count_words("source_mixing") == pytest.approx(
        count_words("near_duplicates"), rel=0.01
    )
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]

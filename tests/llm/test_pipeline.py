"""Test the corpus pipeline on injected defects. The low-quality text and benchmark item are synthetic."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from orderloom.llm.frames import materialize
from orderloom.session import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpora import (
    INTERNAL_COLUMN_NAMES,
    documents,
    perturb_text,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_TEXT = generate_text(random.Random(9), 30)
EDGE_CASE_ROW_COUNTS_BY_STAGE = {
    stage: n_rows for (_, stage), n_rows in zip(corpus_pipeline.STAGES, [7, 15, 17, 17])
}


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_local_df(
        spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def add_extra_columns(docs):
    names = [
        *INTERNAL_COLUMN_NAMES,
        "kept",
        "n_words",
        "spans",
        "contaminated",
        "component_id",
    ]
    extra_columns = (lit("mine").alias(name) for name in names)
    return docs.select(
        "*", length("text").cast("long").alias("n_chars"), *extra_columns
    )


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, data_dir
):
    rng = random.Random(1)
    clean_texts = {n: generate_text(rng, 200) for n in range(20)}
    shared_passage = generate_text(rng, 60)
    unique_prefixes = {
        30: generate_text(rng, 100) + "a",
        31: generate_text(rng, 100) + "b",
    }
    dirty_texts = {
        20: "too short",
        21: "### ".join(generate_text(rng, 100).split()),
        22: clean_texts[0],
        23: perturb_text(rng, clean_texts[1], 1),
        24: f"{generate_text(rng, 80)} {BENCHMARK_TEXT}",
        **{doc_id: text + shared_passage for doc_id, text in unique_prefixes.items()},
    }
    docs = add_extra_columns(documents(spark, (clean_texts | dirty_texts).items()))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns == [*docs.columns, "token_ids", "n_tokens", "round_trips"]
    expected = [
        (doc_id, text, len(text), "mine", True)
        for doc_id, text in (clean_texts | unique_prefixes).items()
    ]
    assert to_multiset(
        result_df.select("doc_id", "text", "n_chars", "kept", "round_trips")
    ) == to_multiset(expected)


@pytest.mark.parametrize("stage, kept", EDGE_CASE_ROW_COUNTS_BY_STAGE.items())
def test_stage_preserves_schema_on_edge_cases(spark, data_dir, stage, kept):
    docs = add_extra_columns(documents(spark, make_edge_case_rows()))
    result_df = materialize(stage(spark, docs, data_dir), "stage")
    assert (result_df.dtypes, result_df.count()) == (docs.dtypes, kept)


def test_empty_corpus_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()

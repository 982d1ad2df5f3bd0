"""Test the contract shared by all operators: return a result for every row and preserve its other columns."""

import pytest
from pyspark.sql.functions import col, lit, when

from orderloom.llm import bpe
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.frames import column
from orderloom.llm.html_extraction import extract_main_text
from orderloom.llm.language_id import identify_languages, train_language_model
from orderloom.llm.language_model import score_documents
from orderloom.llm.near_dedup import group_near_duplicates
from orderloom.llm.quality_classifier import classify_documents
from orderloom.llm.quality_rules import judge_quality
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.suffix_dedup import remove_repeated_bytes
from orderloom.llm.vocabulary import Vocabulary
from tests.helpers import to_multiset
from tests.llm.corpora import INTERNAL_COLUMN_NAMES, documents, make_edge_case_rows


def classified(docs):
    labels_df = docs.selectExpr("doc_id", "1 AS quality")
    return classify_documents(docs, labels_df, col("lang"), col("lang"))


# Each operator is keyed by the name of one of its output columns.
OPERATORS = {
    "lang_pred": lambda docs: identify_languages(docs, train_language_model(docs)),
    "n_bytes": remove_repeated_bytes,
    "n_removed": remove_repeated_passages,
    "base_failed": judge_quality,
    "quality_probability": classified,
    "kept": group_near_duplicates,
    "n_tokens": lambda docs: bpe.decode(
        bpe.encode(docs, Vocabulary.load()), Vocabulary.load()
    ),
    "contaminated": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", docs.doc_id)
    ),
    "perplexity": lambda docs: score_documents(
        docs, col("doc_id") > 9, burn_in=0, samples=1
    ),
    "n_chars": extract_main_text,
}


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("result", OPERATORS)
def test_operator_returns_result_per_row_and_preserves_other_columns(
    spark, result, rows
):
    docs = documents(spark, rows).select(
        "*",
        when(col("doc_id") > 7, "en").alias("lang"),
        col("text").alias("html"),
        lit("stale").alias(result.upper()),
        *(lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES),
    )
    actual = (
        OPERATORS[result](docs)
        .select("doc_id", result, *map(column, INTERNAL_COLUMN_NAMES))
        .collect()
    )
    assert to_multiset(row[:1] for row in actual) == to_multiset(
        row[:1] for row in rows
    )
    assert all(
        row[1] not in (None, "stale") and set(row[2:]) == {"mine"} for row in actual
    )

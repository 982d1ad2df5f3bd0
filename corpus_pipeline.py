"""Pipeline that converts the raw documents in a data directory into token ids for training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Each result is materialized as Parquet in the shared
scratch directory, so losing an executor never triggers recomputation of a completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from orderloom.llm import bpe
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.frames import passthrough_struct, materialize
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.quality_rules import judge_quality
from orderloom.llm.queries import read_table
from orderloom.llm.suffix_dedup import remove_repeated_bytes
from orderloom.llm.vocabulary import Vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return (
        judge_quality(_wrap_document(docs), keep=["document"])
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings, keeping every row and recomputing `n_chars`."""
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", length("text").cast("long"))
    wrapped_df = _wrap_document(docs).withColumn(
        "document", col("document").withField("text", lit(""))
    )
    return (
        remove_repeated_bytes(wrapped_df)
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the data directory's benchmark table."""
    flagged_df = find_contamination(
        _wrap_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode back to the text)."""
    tokenized_df = bpe.encode(docs, Vocabulary.load(), and_decode=True)
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    return tokenized_df.withColumn("round_trips", round_trips).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_document(docs: DataFrame) -> DataFrame:
    """Select the id, text and a `document` struct that keeps input columns from being replaced."""
    return docs.select(
        "doc_id", "text", passthrough_struct(docs.columns, ()).alias("document")
    )

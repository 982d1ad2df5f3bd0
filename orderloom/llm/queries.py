"""Named jobs that each apply one operator to a full table in a data directory and summarize it.

`documents.parquet`  doc_id, text, lang, source
`labels.parquet`     doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
`benchmark.parquet`  item_id, text
`pages.parquet`      page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from orderloom.llm import bpe
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.frames import is_in_fold
from orderloom.llm.html_extraction import extract_main_text
from orderloom.llm.language_id import identify_languages, train_language_model
from orderloom.llm.language_model import score_documents
from orderloom.llm.near_dedup import group_near_duplicates
from orderloom.llm.quality_classifier import classify_documents
from orderloom.llm.quality_rules import judge_quality
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.suffix_dedup import remove_repeated_bytes
from orderloom.llm.vocabulary import Vocabulary


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, training on four folds and holding out the fifth."""
    held_out = is_in_fold(5, 0)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_read_texts(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize each document."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), window=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occur earlier in the corpus and summarize each document."""
    return remove_repeated_passages(_read_texts(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules, weighted by estimated accuracy, and report decisions and reasons."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = judge_quality(_read_texts(spark, data_dir), keep=["doc_id"])
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality and toxicity probabilities. A document is `kept` if good and not toxic.

    Documents have no URL, so `source` is used as the host and `lang` as the site section.
    """
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    site_cols = col("source"), col("lang")
    scored_df = classify_documents(
        docs, labels, *site_cols, targets=["quality", "toxic"], keep=["doc_id"]
    )
    is_good = col("quality_probability") >= 0.5
    is_toxic = col("toxic_probability") > 0.5
    flag_cols = (
        is_good.alias("is_good"),
        is_toxic.alias("is_toxic"),
        (is_good & ~is_toxic).alias("kept"),
    )
    return scored_df.select("doc_id", *flag_cols, *scored_df.columns[1:])


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, percent=80
    ).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's packed token ids and of their decoded bytes."""
    encoded_df = bpe.encode(
        _read_texts(spark, data_dir), Vocabulary.load(), packed=True, and_decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and locate benchmark passages in each document, including reworded ones."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).drop("text")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    return score_documents(
        _read_texts(spark, data_dir), held_out=is_in_fold(7, 2)
    ).drop("text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")

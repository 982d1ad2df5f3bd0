"""Classify documents from their text, host and URL path using hierarchical empirical Bayes.

A logistic regression scores each document's text (its evidence). Aggregating the scores gives path
and host posteriors, with each path shrunk toward its host and each host toward the corpus mean.
Shrinkage strength is estimated from the variance between paths and between hosts. The leave-one-out
posterior of a document's path then replaces the classifier's global prior.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    exists,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from orderloom.llm.frames import passthrough_struct, materialize, text_or_empty
from orderloom.llm.text_classifier import TextClassifier, extract_features
from orderloom.operators.skew import salted_join

OUTPUT_COLUMNS = ("evidence", "host_posterior", "path_posterior", "probability")
PATH = ["host", "path"]

MIN_PROBABILITY = 1e-6
# Bounds on prior strength, in pseudo-documents. The maximum means no between-group variance.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e15


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without `www.` and its first directory; null if malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    targets: Sequence[str] = ("quality",),
    max_examples: int = 10_000,
    max_terms: int = 300,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add four positive-class probabilities per target, a 0/1 column of `labels` keyed by `doc_id`.

    `<target>_evidence` uses only the text, `<target>_host_posterior` uses the host's other paths,
    `<target>_path_posterior` also uses the path's other documents, and `<target>_probability`
    combines them. The regression is fitted on at most `max_examples` labelled ids, sampled by hash,
    with at most `max_terms` word features; all other steps use every document.
    `keep` selects the input columns to pass through.

    Null labels are ignored. Multiple labels for an id are resolved by majority vote, with ties
    going to 1. If either class has no examples, the evidence is the smoothed positive rate. A null
    host or path is treated as an empty string, and duplicate rows each count toward their path.
    """
    result_columns = [
        f"{target}_{output}" for target in targets for output in OUTPUT_COLUMNS
    ]
    site_columns = (
        coalesce(col.cast("string"), lit("")).alias(name)
        for name, col in zip(PATH, (host, path))
    )
    rows = docs.select(
        passthrough_struct(keep or docs.columns, result_columns),
        *site_columns,
        text_or_empty().alias("text"),
    )
    examples = materialize(
        extract_features(
            _select_training_examples(docs, labels, targets, max_examples)
        ),
        "examples",
    )

    def fit_and_predict(target_index: int) -> Column:
        labelled = examples.withColumn("label", F.col("labels")[target_index]).dropna(
            subset="label"
        )
        return _clamp_probability(TextClassifier.fit(labelled, max_terms).probability())

    scored = extract_features(rows).select(
        "row",
        *PATH,
        array(*map(fit_and_predict, range(len(targets)))).alias("evidence"),
        monotonically_increasing_id().alias("number"),
    )
    combined = apply_site_priors(materialize(scored, "evidence"), len(targets))
    outputs = (
        F.col(output)[t] for t in range(len(targets)) for output in OUTPUT_COLUMNS
    )
    return combined.select(
        "row.*", *(output.alias(name) for output, name in zip(outputs, result_columns))
    )


def apply_site_priors(scored: DataFrame, targets: int) -> DataFrame:
    """Add the remaining `OUTPUT_COLUMNS` to rows with `host`, `path`, `number` and `evidence`.

    `number` salts the join, so it should vary across rows. Each output is an array with one
    probability per target.
    """

    def per_target_array(name: str, build_column) -> Column:
        return array(*map(build_column, range(targets))).alias(name)

    evidence = F.col("evidence")
    n = F.col("n")
    total = F.col("total")
    path_stats = scored.groupBy(*PATH).agg(
        F.count("*").cast("double").alias("n"),
        per_target_array("total", lambda t: F.sum(evidence[t])),
        per_target_array("squares", lambda t: F.sum(evidence[t] ** 2)),
    )
    path_stats = materialize(path_stats, "paths")
    priors = [SitePrior.estimate(path_stats, t) for t in range(targets)]

    # Cap each path's effective sample size so that one large path cannot dominate its host.
    path_stats = path_stats.select(
        "*", per_target_array("weight", lambda t: 1 / (1 + n / priors[t].path_strength))
    )
    weight = F.col("weight")
    host_stats = path_stats.groupBy("host").agg(
        per_target_array("host_n", lambda t: F.sum(weight[t] * n)),
        per_target_array("host_total", lambda t: F.sum(weight[t] * total[t])),
    )

    def host_posterior(t: int) -> Column:
        other_path_stats = (
            F.col("host_total")[t] - weight[t] * total[t],
            F.col("host_n")[t] - weight[t] * n,
        )
        return _smoothed_mean(
            *other_path_stats, lit(priors[t].mean), priors[t].host_strength
        )

    def path_posterior(t: int) -> Column:
        prior_mean = F.col("host_posterior")[t]
        return _smoothed_mean(
            total[t] - evidence[t], n - 1, prior_mean, priors[t].path_strength
        )

    def combined_probability(t: int) -> Column:
        odds = (
            _odds(evidence[t])
            * _odds(F.col("path_posterior")[t])
            / _odds(priors[t].mean)
        )
        return odds / (1 + odds)

    path_stats = salted_join(path_stats, host_stats, ["host"], "path")
    path_stats = path_stats.select(
        *PATH, "n", "total", per_target_array("host_posterior", host_posterior)
    )
    enriched = salted_join(scored, path_stats, PATH, "number")
    enriched = enriched.select("*", per_target_array("path_posterior", path_posterior))
    return enriched.select("*", per_target_array("probability", combined_probability))


class SitePrior(NamedTuple):
    """The corpus mean and the strengths of the host-level and path-level beta priors."""

    mean: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, path_stats: DataFrame, target_index: int) -> SitePrior:
        """Estimate the prior by the method of moments, using an unbalanced nested ANOVA."""
        n = F.col("n")
        total = F.col("total")[target_index]
        host_stats = path_stats.groupBy("host").agg(
            F.count("*").alias("paths"),
            F.sum(n).alias("n"),
            F.sum(n * n).alias("path_sizes"),
            F.sum(total).alias("total"),
            F.sum(F.col("squares")[target_index]).alias("by_document"),
            F.sum(total * total / n).alias("by_path"),
            (F.sum(total) ** 2 / F.sum(n)).alias("by_host"),
            (F.sum(n * n) / F.sum(n)).alias("nested_sizes"),
            (F.sum(n) ** 2).alias("host_sizes"),
            lit(1).alias("hosts"),
        )
        [sums] = host_stats.agg(
            *(F.sum(name).alias(name) for name in host_stats.columns[1:])
        ).collect()
        if not sums.n:
            return cls(0.5, MAX_STRENGTH, MAX_STRENGTH)

        def variance_component(excess_ss: float, divisor: float) -> float:
            return max(excess_ss, 0) / divisor if divisor > 0.5 else 0.0

        within_var = variance_component(
            sums.by_document - sums.by_path, sums.n - sums.paths
        )
        excess_ss = sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var
        path_var = variance_component(excess_ss, sums.n - sums.nested_sizes)
        excess_ss = (
            sums.by_host - sums.total**2 / sums.n - (sums.hosts - 1) * within_var
        )
        excess_ss -= (sums.nested_sizes - sums.path_sizes / sums.n) * path_var
        host_var = variance_component(excess_ss, sums.n - sums.host_sizes / sums.n)
        if sums.n == sums.paths:
            within_var, path_var = path_var, 0.0
        strengths = (
            within_var / v if v else MAX_STRENGTH for v in (host_var, path_var)
        )
        return cls(
            sums.total / sums.n,
            *(min(max(k, MIN_STRENGTH), MAX_STRENGTH) for k in strengths),
        )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], limit: int
) -> DataFrame:
    """Return `text` and a `labels` array for at most `limit` ids, which caps the broadcast size."""
    majority_votes = (
        F.round(avg((F.col(target) != 0).cast("double"))) for target in targets
    )
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    resolved_labels = matched_labels.groupBy("doc_id").agg(
        array(*majority_votes).alias("labels")
    )
    sampled_labels = (
        resolved_labels.filter(exists("labels", isnotnull))
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def _smoothed_mean(
    total: Column, count: Column, prior: Column, strength: float
) -> Column:
    return _clamp_probability((total + strength * prior) / (count + strength))


def _clamp_probability(probability: Column) -> Column:
    return least(greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))


def _odds(probability: Column | float) -> Column | float:
    return probability / (1 - probability)

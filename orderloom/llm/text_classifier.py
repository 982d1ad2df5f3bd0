"""Sparse logistic regression on text statistics and binary bag-of-words features.

The model is fitted on a bounded sample of labelled texts and applied as a native Spark expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log1p,
    lower,
    map_from_arrays,
    regexp_extract_all,
    transform,
    zeroifnull,
)

from orderloom.llm.frames import bind_once, expand_struct
from orderloom.llm.text_counts import (
    compute_text_stats,
    safe_ratio,
    word_variety,
    split_words,
)

L1_PENALTY = 0.5
NEWTON_STEPS = 25
MIN_WEIGHT = 0.01


def extract_features(df: DataFrame) -> DataFrame:
    """Replace `text` with arrays of text statistics (`form`) and lowercase words (`terms`)."""
    text = col("text")
    stats_df = expand_struct(
        df, bind_once(split_words(text), lambda words: compute_text_stats(text, words))
    )
    rates = [
        *(
            safe_ratio(count_col, "n_words")
            for count_col in ("n_symbols", "n_lone_marks", "n_exclamations")
        ),
        *(
            safe_ratio(count_col, "word_chars")
            for count_col in ("n_non_letters", "n_capitals", "n_digits")
        ),
        safe_ratio("n_distinct_words", "n_words"),
        safe_ratio("n_dup_lines", "n_lines"),
        1 - safe_ratio("n_ended_lines", "n_lines"),
    ]
    word_stats = col("n_words"), safe_ratio("word_chars", "n_words"), word_variety()
    # Log-scale the features so that a single regularization penalty suits all of them.
    form_features = (
        log1p(zeroifnull(value))
        for value in (*(100 * rate for rate in rates), *word_stats)
    )
    terms = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0).alias("terms")
    return stats_df.select(
        *df.drop("text").columns, array(*form_features).alias("form"), terms
    )


class TextClassifier(NamedTuple):
    intercept: float
    form_weights: list[float]
    term_weights: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, max_terms: int) -> TextClassifier:
        """Fit on `extract_features` rows with a `label` of 0 or 1. They must fit in driver memory.

        Only the `max_terms` terms most associated with the label are eligible for a weight.
        """
        [(n_examples, n_positive)] = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).collect()
        if not 0 < n_positive < n_examples:
            return cls(
                float(np.log((n_positive + 1) / (n_examples - n_positive + 1))), [], {}
            )
        terms = _select_top_terms(train_df, n_positive / n_examples, max_terms)
        term_flags = bind_once(
            array_intersect("terms", _string_array_literal(terms)),
            lambda present_terms: transform(
                _string_array_literal(terms),
                lambda term: array_contains(present_terms, term),
            ),
        )
        row_values = concat(
            array("label", lit(1.0)), "form", term_flags.cast("array<double>")
        )
        flat_values = (
            train_df.select(row_values).toArrow().column(0).combine_chunks().flatten()
        )
        matrix = flat_values.to_numpy().reshape(n_examples, -1)
        intercept, *weights = _fit_l1_weights(matrix[:, 1:], matrix[:, 0]).tolist()
        n_form_features = len(weights) - len(terms)
        term_weights = {
            t: w
            for t, w in zip(terms, weights[n_form_features:])
            if abs(w) >= MIN_WEIGHT
        }
        return cls(intercept, weights[:n_form_features], term_weights)

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over `extract_features` columns."""
        form_score = sum(
            col("form")[i] * weight for i, weight in enumerate(self.form_weights)
        )
        terms = _string_array_literal(list(self.term_weights))
        weights = lit(list(self.term_weights.values())).cast("array<double>")
        log_odds = aggregate(
            array_intersect("terms", terms),
            lit(self.intercept) + form_score,
            lambda acc, term: acc + map_from_arrays(terms, weights)[term],
        )
        return 1 / (1 + exp(-log_odds))


def _select_top_terms(
    train_df: DataFrame, positive_rate: float, max_terms: int
) -> list[str]:
    """Select the top terms by chi-squared score, among those in at least two examples."""
    occurrences = train_df.select(
        "label", explode(array_distinct("terms")).alias("term")
    )
    chi_squared = F.pow(F.sum("label") - positive_rate * count("*"), 2) / count("*")
    scores = occurrences.groupBy("term").agg(
        chi_squared.alias("score"), count("*").alias("uses")
    )
    ranked = scores.filter("uses > 1").orderBy(desc("score"), "term")
    return [row.term for row in ranked.take(max_terms)]


def _fit_l1_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights by Newton's method, approximating L1 with an iteratively reweighted ridge.

    The first feature is the constant intercept term and is not penalized.
    """
    penalties = np.full(features.shape[1], L1_PENALTY)
    penalties[0] = 0

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + ridge @ weights**2 / 2

    weights, ridge = np.zeros_like(penalties), penalties
    for _ in range(NEWTON_STEPS):
        predicted = np.exp(-np.logaddexp(0, -features @ weights))
        scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
        gradient = (predicted - labels) @ features + ridge * weights
        step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
        weights = min(
            (weights - step_size * step for step_size in (1, 0.3, 0.1, 0)), key=loss
        )
        ridge = penalties / (np.abs(weights) + 1e-6)
    return weights


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")

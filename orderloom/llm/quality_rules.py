"""Quality filtering by weak supervision, with DataFrame functions only.

Each rule votes that a text is good or bad, or abstains. No labels are needed: how far the rules
agree over the corpus tells how accurate each is (Dawid and Skene, "Maximum Likelihood Estimation of
Observer Error-Rates Using the EM Algorithm", 1979). The posterior probability then decides, so a
text can fail an unreliable rule and still be kept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, struct, when

from orderloom.llm.frames import (
    passthrough_struct,
    bind_once,
    materialize,
    text_or_empty,
)
from orderloom.llm.text_counts import (
    compute_text_stats,
    safe_ratio,
    repeated_words,
    word_variety,
    split_words,
)

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Beliefs before any data: a rule seldom objects to a good text, and sees only its own kind of bad
# one. They keep the classes from swapping or drifting on a small or one-sided corpus, and weigh too
# little to bias the estimates on any other.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.25
PRIOR_WEIGHT = 0.003
MIN_PRIOR_ROWS = 10
MAX_ITERATIONS = 200
TOLERANCE = 1e-7


def build_rule_votes() -> dict[str, Column]:
    """Each rule's vote on the counts of a text. A ratio of nothing is null, and abstains."""
    word_length = safe_ratio("word_chars", "n_words")
    ended_lines = safe_ratio("n_ended_lines", "n_lines")
    return {
        "symbols": _vote_by_thresholds(safe_ratio("n_symbols", "n_words"), 0.02, 0.1),
        "lone_marks": _vote_by_thresholds(
            safe_ratio("n_lone_marks", "n_words"), 0.03, 0.15
        ),
        "exclamations": _vote_by_thresholds(
            safe_ratio("n_exclamations", "n_words"), 0.05, 0.25
        ),
        "non_letters": _vote_by_thresholds(
            safe_ratio("n_non_letters", "word_chars"), 0.08, 0.15
        ),
        "capitals": _vote_by_thresholds(
            safe_ratio("n_capitals", "word_chars"), 0.1, 0.3
        ),
        "digits": _vote_by_thresholds(safe_ratio("n_digits", "word_chars"), 0.05, 0.2),
        "repeated_lines": _vote_by_thresholds(
            safe_ratio("n_dup_lines", "n_lines"), 0.1, 0.3
        ),
        "repeated_words": _vote_by_thresholds(
            safe_ratio("n_repeat_words", "n_words"), 0.2, 0.4
        ),
        "word_length": _vote(word_length.between(4, 7), ~word_length.between(3, 10)),
        "word_variety": _vote(word_variety() > 5, word_variety() < 3),
        "sentence_ends": _vote(ended_lines > 0.8, ended_lines < 0.3),
    }


def judge_quality(
    docs: DataFrame, threshold: float = 0.5, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add each whole text's counts, its `quality` probability, and whether it is `kept`.

    `objections` names the rules that voted against it. A text is `base_failed`, and never kept, if
    it has under 50 words (as a null text has) or over half of them lie in repeated three-word
    windows. Any other is kept from a quality of `threshold` on. Ids play no part, and each repeated
    row counts in the fit. `keep` limits the input columns that pass through, which are saved once.
    """
    rules, text = build_rule_votes(), text_or_empty()

    def counts_of(words: Column) -> Column:
        return struct(
            compute_text_stats(text, words).alias("form"),
            repeated_words(words, 3).alias("n"),
        )

    counts = bind_once(split_words(text), counts_of).alias("counts")
    count_names = [
        *docs.select(counts).select("counts.form.*").columns,
        "n_repeat_words",
    ]
    results = [*count_names, "base_failed", "kept", "quality", "objections"]
    counted = materialize(
        docs.select(passthrough_struct(keep or docs.columns, results), counts),
        "text-counts",
    )
    voted = counted.select(
        "row", "counts.form.*", col("counts.n").alias("n_repeat_words")
    )
    voted = voted.withColumn("votes", array(*rules.values()))

    # At most three to the power of the number of rules, whatever the size of the corpus.
    patterns = voted.groupBy("votes").count().collect()
    model = LabelModel.fit({tuple(votes): rows for votes, rows in patterns}, len(rules))

    quality = model.quality(col("votes"))
    repeats_much = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | repeats_much
    return voted.select(
        "row.*",
        *count_names,
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= threshold)).alias("kept"),
        quality.alias("quality"),
        F.filter(lit(list(rules)), lambda _, i: col("votes")[i] == BAD).alias(
            "objections"
        ),
    )


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and how often each rule is right when it votes on either class."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, rows_by_votes: Mapping[tuple[int, ...], int], rules: int
    ) -> LabelModel:
        """Expectation-maximisation, from the guess that texts with two objections are bad."""
        patterns = sorted(rows_by_votes)
        prior_rows = MIN_PRIOR_ROWS + PRIOR_WEIGHT * sum(rows_by_votes.values())

        def smoothed(hits: float, trials: float, prior: float) -> float:
            return (hits + prior_rows * prior) / (trials + prior_rows)

        def accuracies(
            weights: list[float], truth: int, prior: float
        ) -> tuple[float, ...]:
            tallies = [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in range(rules)]
            for votes, weight in zip(patterns, weights):
                for tally, vote in zip(tallies, votes):
                    tally[vote] += weight
            return tuple(smoothed(t[truth], t[GOOD] + t[BAD], prior) for t in tallies)

        beliefs = [float(votes.count(BAD) < 2) for votes in patterns]
        for _ in range(MAX_ITERATIONS):
            good = [
                rows_by_votes[votes] * belief
                for votes, belief in zip(patterns, beliefs)
            ]
            bad = [rows_by_votes[votes] - rows for votes, rows in zip(patterns, good)]
            model = cls(
                smoothed(sum(good), sum(good) + sum(bad), PRIOR_GOOD_SHARE),
                accuracies(good, GOOD, PRIOR_ACCURACY_ON_GOOD),
                accuracies(bad, BAD, PRIOR_ACCURACY_ON_BAD),
            )
            before, beliefs = beliefs, [model.posterior(votes) for votes in patterns]
            if all(abs(new - old) < TOLERANCE for new, old in zip(beliefs, before)):
                break
        return model

    def posterior(self, votes: Sequence[int]) -> float:
        """The probability that a text with these votes is good."""
        evidence = sum(self._evidence(rule, vote) for rule, vote in enumerate(votes))
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-evidence))

    def quality(self, votes: Column) -> Column:
        """`posterior` for a column of votes."""
        evidence = sum(
            lit([self._evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)])[
                votes[rule] - BAD
            ]
            for rule in range(len(self.accuracy_on_good))
        )
        return 1 / (1 + (1 / self.good_share - 1) * exp(-evidence))

    def _evidence(self, rule: int, vote: int) -> float:
        on_good = self.accuracy_on_good[rule]
        on_bad = self.accuracy_on_bad[rule]
        return math.log(
            {GOOD: on_good / (1 - on_bad), BAD: (1 - on_good) / on_bad}.get(vote, 1)
        )


def _vote(good: Column, bad: Column) -> Column:
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def _vote_by_thresholds(value: Column, good_below: float, bad_above: float) -> Column:
    return _vote(value < good_below, value > bad_above)

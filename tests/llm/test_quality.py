"""Test the weakly supervised quality rules and the site-aware classifier. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from orderloom.llm import queries
from orderloom.llm.quality_classifier import (
    SitePrior,
    classify_documents,
    apply_site_priors,
    parse_site,
)
from orderloom.llm.quality_rules import ABSTAIN, BAD, GOOD, LabelModel, judge_quality
from orderloom.session import create_local_df
from tests.helpers import to_multiset, read_parquet_rows
from tests.llm.brute_force import text_counts
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_text_counts_match_brute_force(spark):
    texts = [
        "a a a a",
        "a b c",
        "a b c x a b c",
        "x\n\n \nx\nx\r\n \nx ",
        "#1 <b> a|b 100% & $*",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    actual = judge_quality(documents(spark, rows)).collect()
    assert to_multiset(
        [r.text, *(r[name] for name in COUNT_COLUMNS)] for r in actual
    ) == to_multiset((text, *text_counts(text)) for _, text in rows)
    for row in actual:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)

    model = LabelModel.fit(
        Counter(map(simulate_votes, [GOOD] * 14_000 + [BAD] * 6_000)), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.04)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.04)
    assert model.posterior([GOOD, ABSTAIN, ABSTAIN, BAD, BAD]) > 0.5


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, rng.randrange(50, 400), rng.choice(["en", "ru"])))
        for n in range(200)
    ]
    assert judge_quality(documents(spark, rows)).filter("NOT kept").isEmpty()


def test_rules_agree_with_labels_and_tolerate_isolated_violations(spark, corpus_dir):
    labels = {
        doc_id: quality
        for doc_id, quality, _ in read_parquet_rows(corpus_dir, "labels")
    }
    predictions = (
        queries.quality_rules(spark, corpus_dir).filter("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in predictions if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert any(row.kept and row.objections for row in predictions)


def test_classifier_held_out_accuracy(spark, corpus_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    labels_df.filter("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    predictions_df = queries.quality_classifier(spark, str(tmp_path)).join(
        labels_df, "doc_id"
    )
    accuracy_exprs = (
        "avg(int(is_good = (quality = 1)))",
        "avg(int(is_toxic = (toxic = 1)))",
    )
    assert (
        min(predictions_df.filter("doc_id % 4 = 0").selectExpr(*accuracy_exprs).first())
        >= 0.95
    )


def test_classifier_handles_null_and_conflicting_labels(spark):
    docs = documents(spark, [(1, "one"), (2, None), (3, "three")])
    label_rows = [(1, 0), (1, 1), (2, 1), (3, None), (None, 0), (4, 0)]
    labels_df = create_local_df(spark, label_rows, "doc_id long, quality int")
    result_df = classify_documents(docs, labels_df, lit(None), lit(None))
    assert to_multiset(
        result_df.select("quality_evidence", "quality_probability")
    ) == to_multiset([(0.75, 0.75)] * 3)


def test_site_priors_shrink_sparse_sites_and_shift_scores_on_large_sites(
    spark, many_blocks
):
    rng = random.Random(3)
    site_rates = {
        ("good", "a"): 0.9,
        ("good", "b"): 0.9,
        ("spam", "a"): 0.1,
        ("spam", "b"): 0.1,
    }
    site_rates |= {("mixed", "blog"): 0.7, ("mixed", "tags"): 0.3}
    rows = [
        (*s, 0.95 if rng.random() < site_rates[s] else 0.05)
        for s in site_rates
        for _ in range(300)
    ]
    probe_sites = [*site_rates, ("spam", "new"), ("tiny", "a")]
    rows += [("tiny", "a", 0.05), *((*site, 0.5) for site in probe_sites)]
    schema = "number long, host string, path string, evidence array<double>"
    scored_df = create_local_df(
        spark, [(n, h, p, [e]) for n, (h, p, e) in enumerate(rows)], schema
    )
    adjusted_rows = (
        apply_site_priors(scored_df, 1).filter("evidence[0] = 0.5").collect()
    )
    probabilities = {(row.host, row.path): row.probability[0] for row in adjusted_rows}
    assert {site: probabilities[site] for site in site_rates} == pytest.approx(
        site_rates, abs=0.08
    )
    assert (
        probabilities["spam", "a"]
        < probabilities["spam", "new"]
        < probabilities["tiny", "a"]
        < 0.5
    )


def test_site_prior_estimate_recovers_prior_strengths(spark):
    rng, path_stats = random.Random(4), []
    for host in range(300):
        host_mean = rng.gauss(0.5, 0.1)
        for _ in range(rng.randrange(1, 8)):
            path_mean = rng.gauss(host_mean, 0.05)
            values = [rng.gauss(path_mean, 0.2) for _ in range(rng.randrange(1, 80))]
            path_stats.append(
                (host, float(len(values)), [sum(values)], [sum(v * v for v in values)])
            )
    schema = "host long, n double, total array<double>, squares array<double>"
    prior = SitePrior.estimate(create_local_df(spark, path_stats, schema), 0)
    assert tuple(prior) == pytest.approx((0.5, 4, 16), rel=0.2)


def test_parse_site_extracts_host_and_top_level_directory(spark):
    urls = [
        ["https://WWW.Example.com/en/1.html?x=/y/"],
        ["http://example.net/top"],
        ["not a url"],
    ]
    result_df = create_local_df(spark, urls, "url string").select(
        *parse_site(col("url"))
    )
    assert to_multiset(result_df) == to_multiset(
        [("example.com", "en"), ("example.net", ""), (None, None)]
    )

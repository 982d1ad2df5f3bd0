"""Test that models beat a constant baseline, avoid data leakage, and handle small datasets."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from orderloom.models.delivery_days import expected_delivery_days, predict_delivery_days
from orderloom.models.low_reviews import (
    predict_low_review_probability,
    predict_low_review,
)
from orderloom.models.missing_scores import (
    predict_missing_scores,
    predict_scores_from_text,
)
from orderloom.models.segments import RFM_COLUMNS, customer_segments
from orderloom.models.topics import complaint_topics, find_topics
from orderloom.session import create_local_df
from orderloom.sources.dataset import Dataset
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, TABLES
from tests.helpers import assert_matches_sql, connect_duckdb

TEST_SPLIT_FILTER = "order_purchase_timestamp >= '2018-04-01'"
HAS_TEXT_FILTER = (
    "(review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)"
)
TRAIN_SPLIT_FILTER = (
    "review_score BETWEEN 1 AND 5 AND review_creation_date < '2018-04-01'"
)
ACTUAL_DAYS_SQL = """IF(order_delivered_customer_date >= order_purchase_timestamp,
    order_delivered_customer_date::DATE - order_purchase_timestamp::DATE, NULL)::INT"""

# Per job: prediction columns, a condition they must satisfy, and reference SQL for the other columns.
EXPECTED_OUTPUTS = {
    predict_low_review: (
        ["low_probability"],
        "low_probability BETWEEN 0 AND 1",
        f"""SELECT review_id, order_id, review_score < 3 AS is_low
            FROM stored_reviews JOIN stored_orders USING (order_id)
            WHERE review_score BETWEEN 1 AND 5 AND {TEST_SPLIT_FILTER}""",
    ),
    predict_missing_scores: (
        ["predicted_score"],
        "predicted_score BETWEEN 1 AND 5",
        f"SELECT review_id, review_score FROM stored_reviews WHERE {HAS_TEXT_FILTER} AND NOT ({TRAIN_SPLIT_FILTER})",
    ),
    predict_delivery_days: (
        ["predicted_days"],
        "predicted_days BETWEEN 0 AND 1000",
        f"SELECT order_id, {ACTUAL_DAYS_SQL} AS actual_days FROM stored_orders WHERE {TEST_SPLIT_FILTER}",
    ),
    customer_segments: (
        ["segment"],
        "segment BETWEEN 0 AND 4",
        """SELECT customer_id,
                  (max(max(order_purchase_timestamp::DATE)) OVER ()
                   - max(order_purchase_timestamp::DATE))::INT AS recency_days,
                  count(DISTINCT order_id) AS orders,
                  coalesce(sum(payment_value), 0)::DECIMAL(20,2) AS paid_total
           FROM stored_orders LEFT JOIN stored_payments USING (order_id) GROUP BY customer_id""",
    ),
    complaint_topics: (
        ["topic", "topic_words", "topic_share"],
        """IF(topic IS NULL, topic_words IS NULL,
              topic_words != '' AND topic_share BETWEEN 0.1 AND 1)""",
        """SELECT review_id, order_id, review_score FROM stored_reviews
           WHERE review_score IN (1, 2) AND review_comment_message IS NOT NULL""",
    ),
}


def query_mean(data_dir, value_expr, from_clause):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"SELECT avg({value_expr}) FROM {from_clause}"
        ).fetchall()[0][0]


def make_reviews_df(spark, scored_messages):
    rows = [
        (f"r{n}", "o1", score, None, message, date(2018, 1, 1), None)
        for n, (score, message) in enumerate(scored_messages)
    ]
    return create_local_df(spark, rows, REVIEWS.schema)


@pytest.mark.parametrize("name", ["shop", "odd", "empty"])
@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_every_row_gets_a_prediction_in_range(spark, data_dirs, job, name):
    prediction_columns, condition, sql = EXPECTED_OUTPUTS[job]
    result = job(spark, data_dirs[name])
    assert result.where(f"({condition}) IS NOT TRUE").isEmpty()
    assert_matches_sql(result.drop(*prediction_columns), sql, data_dirs[name])


def test_low_review_model_meets_auc_threshold_without_label_leakage(spark, data_dirs):
    orders, payments, reviews = map(Dataset(spark, data_dirs["shop"]).stored, TABLES)
    predictions = (
        predict_low_review_probability(orders, payments, reviews)
        .orderBy("review_id")
        .toPandas()
    )
    num_positive = predictions.is_low.sum()
    num_negative = (~predictions.is_low).sum()
    u_statistic = (
        predictions.low_probability.rank()[predictions.is_low].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * num_negative) >= 0.75

    masked_score = expr(
        f"IF({TEST_SPLIT_FILTER} AND review_score BETWEEN 1 AND 5, 3, review_score)"
    )
    reviews = reviews.join(orders, "order_id").withColumn("review_score", masked_score)
    masked_predictions = (
        predict_low_review_probability(orders, payments, reviews)
        .orderBy("review_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        masked_predictions.low_probability, predictions.low_probability, rtol=1e-4
    )


def test_delivery_model_beats_mean_baseline_using_only_purchase_time_features(
    spark, data_dirs
):
    dataset = Dataset(spark, data_dirs["shop"])
    orders = dataset.stored(ORDERS)
    payments = dataset.stored(PAYMENTS)
    predictions = (
        expected_delivery_days(orders, payments).orderBy("order_id").toPandas()
    )
    train_mean = query_mean(
        data_dirs["shop"],
        ACTUAL_DAYS_SQL,
        f"stored_orders WHERE NOT {TEST_SPLIT_FILTER}",
    )
    mae = (predictions.predicted_days - predictions.actual_days).abs().mean()
    assert mae <= 0.85 * (train_mean - predictions.actual_days).abs().mean()

    post_purchase_columns = [
        "order_status",
        *(field.name for field in ORDERS.fields if not field.required),
    ]
    orders = orders.withColumns(
        {
            name: expr(f"IF({TEST_SPLIT_FILTER}, NULL, {name})")
            for name in post_purchase_columns
        }
    )
    masked_predictions = (
        expected_delivery_days(orders, payments).orderBy("order_id").toPandas()
    )
    np.testing.assert_allclose(
        masked_predictions.predicted_days, predictions.predicted_days, rtol=1e-4
    )


def test_score_model_beats_mean_baseline(spark, data_dirs):
    data_dir = data_dirs["shop"]
    predictions = (
        predict_missing_scores(spark, data_dir)
        .where("review_score BETWEEN 1 AND 5")
        .toPandas()
    )
    train_mean = query_mean(
        data_dir,
        "review_score",
        f"stored_reviews WHERE {HAS_TEXT_FILTER} AND {TRAIN_SPLIT_FILTER}",
    )
    mae = (predictions.predicted_score - predictions.review_score).abs().mean()
    assert mae <= 0.75 * (train_mean - predictions.review_score).abs().mean()


def test_score_model_ignores_case_and_does_not_truncate_long_text(spark):
    labeled = [(1, "veio péssimo"), (5, "veio ótimo")]
    unlabeled = [
        (0, text) for text in ("ÓTIMO", "ótimo", "veio " * 9000 + "péssimo", "!?")
    ]
    predictions = predict_scores_from_text(
        make_reviews_df(spark, labeled + unlabeled)
    ).orderBy("review_id")
    uppercase_score, lowercase_score, long_text_score, no_tokens_score = (
        row.predicted_score for row in predictions.collect()
    )
    assert uppercase_score == lowercase_score > 4
    assert (long_text_score < 2, no_tokens_score) == (True, 3)


def test_single_training_label_yields_constant_prediction(spark):
    predictions = predict_scores_from_text(
        make_reviews_df(spark, [(4, "bom"), (0, "ruim")])
    )
    assert predictions.first().predicted_score == 4


def test_customer_segments_form_compact_clusters(spark, data_dirs):
    segments = customer_segments(spark, data_dirs["shop"]).toPandas()
    features = np.log1p(
        segments[list(RFM_COLUMNS)].astype(float).clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments.segment) == set(range(5))
    centroids = np.array(
        [features[segments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments.segment).mean() >= 0.9
    assert (
        squared_distances[segments.index, segments.segment].sum()
        <= 0.55 * (features**2).sum()
    )


def test_topic_model_separates_synthetic_themes(spark):
    # The complaints are synthetic test data.
    themes = [
        "entrega atrasou prazo rastreio",
        "quebrou defeito peça rachada",
        "cobrança dobro cartão estorno",
    ]
    rng = random.Random(6)
    messages = [
        (1, " e ".join(rng.sample(themes[n % 3].split(), 3))) for n in range(300)
    ]
    assignments = find_topics(
        make_reviews_df(spark, [*messages, (1, "???")]), topics=6
    ).collect()
    theme_counts_by_topic = {}
    for row in assignments:
        theme_counts_by_topic.setdefault(row.topic_words, Counter())[
            int(row.review_id[1:]) % 3
        ] += 1
    assert theme_counts_by_topic.pop("(no words)").total() == 1
    for topic_words, theme_counts in theme_counts_by_topic.items():
        [theme_index] = theme_counts
        assert topic_words.split(", ")[0] in themes[theme_index]


def test_topic_model_detects_rare_theme_in_large_corpus(spark):
    # The complaints are synthetic test data.
    common_themes = ["entrega atrasou prazo rastreio", "quebrou defeito peça rachada"]
    rare_theme = "cheiro mofo embalagem úmida"
    rng = random.Random(7)
    themes = [rare_theme] * 90 + common_themes * 10_500
    messages = [(1, " ".join(rng.sample(theme.split(), 3))) for theme in themes]
    assignments = find_topics(make_reviews_df(spark, messages), topics=6).collect()
    assert len(assignments) == len(themes) and all(
        row.topic is not None for row in assignments
    )
    for row in assignments:
        assert row.topic_words.split(", ")[0] in themes[int(row.review_id[1:])]

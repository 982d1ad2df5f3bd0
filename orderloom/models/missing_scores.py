"""Impute missing review scores, which the load stores as 0, from the review text."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    get,
    lit,
    sort_array,
    upper,
)

from orderloom.functions.measures import IS_RATED
from orderloom.functions.text import review_text, words
from orderloom.models.features import CUTOFF
from orderloom.session import coalesce_for_sketch
from orderloom.sources.dataset import Dataset
from orderloom.tables import REVIEWS

NUM_HASH_FEATURES = 1 << 17
DEFAULT_SCORE = 3.0


def predict_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a score from the text of each review that is unscored or from April 2018 onward."""
    return predict_scores_from_text(Dataset(spark, data_dir).stored(REVIEWS))


def predict_scores_from_text(reviews: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Fit naive Bayes on rated reviews from before the cutoff and score all others with text.

    The prediction is the expected value of the score. Without training data, it defaults to 3.
    """
    text_df = reviews.filter(
        "review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL"
    )
    is_training_row = expr(IS_RATED) & (col("review_creation_date") < cutoff)
    train_df = text_df.filter(is_training_row)
    inference_df = text_df.filter(~is_training_row)
    [(scores,)] = train_df.agg(sort_array(collect_set("review_score"))).collect()
    prediction = lit(DEFAULT_SCORE)
    if scores:
        estimator = NaiveBayes(labelCol="review_score", smoothing=0.05)
        model = estimator.fit(_with_features(coalesce_for_sketch(train_df)))
        inference_df = model.transform(_with_features(inference_df))
        inference_df = inference_df.withColumn(
            "chances", vector_to_array("probability")
        )
        prediction = F.round(
            sum(score * get("chances", i) for i, score in enumerate(scores)), 6
        )
    return inference_df.select(
        "review_id", "review_score", prediction.alias("predicted_score")
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features of the full text, so no vocabulary is needed.

    Term frequencies are binary, which keeps the model from being overconfident on repetitive text.
    """
    tokenized_df = reviews.withColumn("words", words(upper(review_text())))
    bigrams_df = NGram(inputCol="words", outputCol="pairs").transform(tokenized_df)
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, binary=True, inputCol="all", outputCol="features"
    )
    return hashing_tf.transform(bigrams_df.withColumn("all", concat("words", "pairs")))

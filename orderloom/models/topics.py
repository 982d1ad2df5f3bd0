"""Topic modeling on the messages of low-scored reviews."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    col,
    explode,
    isnotnull,
    lit,
    size,
    split,
)

from orderloom.functions.measures import IS_LOW_SCORE
from orderloom.functions.text import words
from orderloom.models.features import SEED
from orderloom.operators.ranking import top_n_per_group
from orderloom.session import union_all
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.tables import REVIEWS

NUM_TOPICS = 10
LANGUAGE = "portuguese"
WORDS_PER_TOPIC = 5
MIN_WORD_LENGTH = 3
HASH_BUCKETS = 1 << 15
TRAINING_PASSES = 20
COMMON_WORD_SHARE = 0.05
MAX_COMMON_WORDS = 100
NO_WORDS_LABEL = "(no words)"
MESSAGES_PER_TASK = 1_000_000


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the message of each review scored 1 or 2 to its dominant topic."""
    return find_topics(Dataset(spark, data_dir).stored(REVIEWS).filter(IS_LOW_SCORE))


def find_topics(
    reviews: DataFrame, topics: int = NUM_TOPICS, language: str = LANGUAGE
) -> DataFrame:
    """Return the dominant `topic`, its top words and its share for each review with a message.

    Uses latent Dirichlet allocation (LDA) rather than clustering because a message often mixes
    several complaints. Words are hashed, so none are dropped, and training makes several passes
    over all messages. A large topic can absorb a rare one, so a second model is fitted on messages
    that contain none of their topic's common words. Topic ids start at 0 for the first model and
    at `topics` for the second. Messages with no terms left after stop word removal get topic -1,
    labeled "(no words)".
    """
    with_message_df = reviews.filter(isnotnull("review_comment_message"))
    messages_df = _with_terms(with_message_df, with_message_df.count(), language)
    no_terms_df = messages_df.filter(size("terms") == 0).withColumns(
        {"topic": lit(-1), "topic_words": lit(NO_WORDS_LABEL), "topic_share": lit(1.0)}
    )
    result_dfs = [no_terms_df]
    remaining_df = messages_df.filter(size("terms") > 0)
    for topic_offset in (0, topics):
        if remaining_df.isEmpty():
            break
        assigned_df = _with_topic_words(_assign_topics(remaining_df, topics), topics)
        is_final = col("is_typical") | lit(topic_offset > 0)
        final_df = assigned_df.filter(is_final).withColumn(
            "topic", col("topic") + topic_offset
        )
        result_dfs.append(final_df.drop("is_typical"))
        remaining_df = assigned_df.filter(~is_final).select(messages_df.columns)
    return union_all(result_dfs).drop("terms")


def _with_terms(reviews: DataFrame, row_count: int, language: str) -> DataFrame:
    """Materialize each message's distinct terms, using all cores because training is CPU-bound."""
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords(language))), " "
    )
    terms = array_except(
        words(col("review_comment_message"), MIN_WORD_LENGTH), stop_words
    )
    messages_df = reviews.select(
        "review_id", "order_id", "review_score", terms.alias("terms")
    )
    num_partitions = max(
        reviews.sparkSession.sparkContext.defaultParallelism,
        row_count // MESSAGES_PER_TASK,
    )
    repartitioned_df = messages_df.repartition(num_partitions, "review_id")
    return materialize(repartitioned_df.sortWithinPartitions("review_id"), "messages")


def _assign_topics(messages_df: DataFrame, topics: int) -> DataFrame:
    """Fit LDA and materialize each message with its dominant `topic` and `topic_share`."""
    hashing_tf = HashingTF(
        numFeatures=HASH_BUCKETS, inputCol="terms", outputCol="features"
    )
    features_df = hashing_tf.transform(messages_df)
    # To preserve rare topics, each topic-word prior sums to a pseudo-count of one, and the
    # document-topic prior is fixed so that infrequent topics are not down-weighted.
    lda = LDA(
        k=topics,
        seed=SEED,
        maxIter=TRAINING_PASSES,
        subsamplingRate=1.0,
        learningOffset=1e-6,
        topicConcentration=1 / HASH_BUCKETS,
        optimizeDocConcentration=False,
    )
    shares = vector_to_array(col("topicDistribution"))
    topic = (array_position(shares, array_max(shares)) - 1).cast("int").alias("topic")
    share = F.round(array_max(shares), 4).alias("topic_share")
    distributions_df = lda.fit(features_df).transform(features_df)
    return materialize(
        distributions_df.select(*messages_df.columns, topic, share), "topics"
    )


def _with_topic_words(assigned_df: DataFrame, topics: int) -> DataFrame:
    """Add the topic's top words and flag messages that contain any of its common words."""
    topic_sizes = dict(assigned_df.groupBy("topic").sum("topic_share").collect())
    exploded_df = assigned_df.select(
        "topic", "topic_share", explode("terms").alias("word")
    )
    weights_df = exploded_df.groupBy("topic", "word").agg(
        F.round(F.sum("topic_share"), 4).alias("weight")
    )
    top_word_rows = top_n_per_group(
        weights_df, ["topic"], "word", "weight", MAX_COMMON_WORDS
    ).collect()
    common_words = [[] for _ in range(topics)]
    for topic, word, weight, rank in sorted(top_word_rows, key=lambda row: row.place):
        if rank == 1 or weight >= COMMON_WORD_SHARE * topic_sizes[topic]:
            common_words[topic].append(word)
    topic_terms = split(
        lit([" ".join(word_list) for word_list in common_words])[col("topic")], " "
    )
    label = array_join(F.slice(topic_terms, 1, WORDS_PER_TOPIC), ", ")
    return assigned_df.withColumns(
        {"topic_words": label, "is_typical": arrays_overlap("terms", topic_terms)}
    )

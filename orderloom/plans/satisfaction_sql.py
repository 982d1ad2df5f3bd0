"""DuckDB reference queries for the jobs in `satisfaction`."""

from orderloom.plans.reports_sql import mean

SCORE_BY_DELIVERY_DELAY = f"""
SELECT CASE WHEN late IS NULL THEN 'undelivered' WHEN late >= 8 THEN 'late_8_plus'
            WHEN late >= 4 THEN 'late_4_7' WHEN late >= 1 THEN 'late_1_3'
            ELSE 'on_time' END AS delay_band,
       count(*) AS reviews, {mean("sum(review_score)", "count(*)")} AS average_score,
       count(rated) AS rated_reviews, {mean("sum(rated)", "count(rated)")} AS average_rated_score,
       count(*) FILTER (rated <= 2) AS low_reviews
FROM (SELECT review_score, IF(review_score BETWEEN 1 AND 5, review_score, NULL) AS rated,
             order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS late
      FROM stored_reviews JOIN stored_orders USING (order_id))
GROUP BY delay_band"""

ROLLING_REVIEW_SCORE = f"""
SELECT review_creation_date, reviews, reviews_30d,
       {mean("points_30d", "reviews_30d")} AS average_30d,
       {mean("points_to_date", "reviews_to_date")} AS average_to_date
FROM (SELECT DISTINCT review_creation_date,
             count(*) OVER (PARTITION BY review_creation_date) AS reviews,
             count(*) OVER recent AS reviews_30d, sum(review_score) OVER recent AS points_30d,
             count(*) OVER so_far AS reviews_to_date,
             sum(review_score) OVER so_far AS points_to_date
      FROM stored_reviews
      WINDOW so_far AS (ORDER BY review_creation_date),
             recent AS (ORDER BY review_creation_date RANGE INTERVAL 29 DAY PRECEDING))"""

REVIEW_ANSWER_TIMES = """
SELECT review_score, n AS answered, sorted[(n + 1) // 2] AS median_seconds,
       sorted[(9 * n + 9) // 10] AS p90_seconds
FROM (SELECT review_score, count(*) AS n,
             list_sort(list(date_sub('second', review_creation_date, review_answer_timestamp)))
                 AS sorted
      FROM stored_reviews WHERE review_answer_timestamp >= review_creation_date
      GROUP BY review_score)"""

REVIEW_WORDS_BY_SCORE = r"""
WITH texts AS (
    SELECT review_id, review_score, unnest([review_comment_title, review_comment_message]) AS text
    FROM stored_reviews),
runs AS (SELECT *, unnest(regexp_extract_all(text, '[\p{L}\p{M}]+')) AS run FROM texts),
counts AS (
    SELECT review_score, lower(run) AS word, count(DISTINCT review_id) AS reviews
    FROM runs WHERE length(run) >= 4 GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY review_score ORDER BY reviews DESC, word))::INT AS place
FROM counts QUALIFY place <= 20"""

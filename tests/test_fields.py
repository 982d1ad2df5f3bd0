"""Tests for field-level parsing and normalization. The invalid values are synthetic."""

import random
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from orderloom.functions import fields
from orderloom.functions.measures import mean_score
from orderloom.functions.text import fold_case_and_accents, words
from orderloom.operators.cleaning import parse_field
from orderloom.session import create_local_df
from orderloom.tables import PAYMENTS, REVIEWS
from tests import odd_data
from tests.plain_python import INVALID_NUMBER, read_field


def evaluate_column(spark, column, texts):
    df = create_local_df(spark, [[text] for text in texts], "text string")
    return dict(df.select("text", column).collect())


def test_missing_tokens_require_exact_case_sensitive_match(spark):
    non_missing = ["Null", " ", "NA ", "none", "N/A!"]
    values = evaluate_column(
        spark, fields.parse_text("text"), [None, *fields.MISSING_TOKENS, *non_missing]
    )
    assert len(fields.MISSING_TOKENS) == 19
    assert [value for value in values.values() if value is not None] == non_missing


def test_parse_time_rounds_to_seconds_and_ignores_time_zone(spark, unusual_session):
    expected = {
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "2017-10-15": datetime(2017, 10, 15),
        "2018-12-31T23:59:59.5": datetime(2019, 1, 1),
        "2018-12-31 23:59:59.4999999": datetime(2018, 12, 31, 23, 59, 59),
        " 2018-06-01 01:00:00-03:00 ": datetime(2018, 6, 1, 1),
        **dict.fromkeys(odd_data.INVALID_TIMESTAMPS),
    }
    assert evaluate_column(spark, fields.parse_time("text"), expected) == expected


def test_parse_date_truncates_time_without_rounding(spark):
    expected = {
        "2018-12-31 23:59:59.9": date(2018, 12, 31),
        "2018-12-31 25:00:00": None,
    }
    assert evaluate_column(spark, fields.parse_date("text"), expected) == expected


def test_parse_integer_accepts_only_whole_numbers(spark):
    expected = {
        "2.0": 2,
        "02": 2,
        " +7 ": 7,
        "9" * 18: 10**18 - 1,
        "3.5": None,
        "2.0001": None,
    }
    expected |= dict.fromkeys(odd_data.INVALID_NUMBERS)
    assert evaluate_column(spark, fields.parse_integer("text"), expected) == expected


def test_parse_amount_rounds_exact_decimal_half_away_from_zero(spark):
    rounded_amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " 2 ": "2.00",
        "1.004" + "9" * 60: "1.00",
    }
    rounded_amounts["9" * 18 + ".995"] = "1" + "0" * 18
    expected = {text: Decimal(amount) for text, amount in rounded_amounts.items()}
    assert evaluate_column(spark, fields.parse_amount("text"), expected) == expected


@pytest.mark.parametrize(
    "field, valid",
    [
        (REVIEWS.field("review_answer_timestamp"), odd_data.VALID_TIMESTAMPS),
        (REVIEWS.field("review_creation_date"), odd_data.VALID_TIMESTAMPS),
        (
            PAYMENTS.field("payment_sequential"),
            odd_data.VALID_INTEGERS + odd_data.VALID_AMOUNTS,
        ),
    ],
)
def test_parse_field_matches_reference_on_single_character_edits(spark, field, valid):
    rng = random.Random(0)
    texts = set()
    for text in rng.choices(valid, k=5000):
        pos = rng.randrange(len(text) + 1)
        texts.add(
            text[:pos]
            + rng.choice(["", *"0123569 .:-+TZ\n"])
            + text[pos + rng.randrange(2) :]
        )
    values = {text: read_field(field, text) for text in texts}
    expected = {
        text: None if value is INVALID_NUMBER else value
        for text, value in values.items()
    }
    assert (
        evaluate_column(spark, parse_field(replace(field, name="text")), texts)
        == expected
    )


def test_folding_normalizes_only_case_and_accents(spark):
    groups = [
        ["ação", "AÇÃO", "ac\u0327a\u0303o", "Acao"],
        ["οδός", "ΟΔΟΣ", "οδοσ"],
        ["İl", "il"],
        ["acao "],
        ["acao\u00a0"],
        ["a\u200bcao"],
    ]
    folded = evaluate_column(spark, fold_case_and_accents(col("text")), sum(groups, []))
    assert [len({folded[text] for text in group}) for group in groups] == [1] * len(
        groups
    )
    assert len(set(folded.values())) == len(groups)


def test_words_tokenizes_runs_of_letters_and_combining_marks(spark):
    text = "NÃO-gostei d'ÁGUA na\u0303o 12abcd"
    actual = evaluate_column(spark, words(col("text"), 4), [text])
    assert actual[text] == ["gostei", "água", "na\u0303o", "abcd"]


def test_mean_score_rounds_half_away_from_zero(spark):
    totals = [(20001, 20000), (-20001, 20000), (1, 3), (0, 0)]
    means_df = create_local_df(spark, totals, "total bigint, n bigint").select(
        mean_score(col("total"), col("n")).cast("string")
    )
    assert [mean for (mean,) in means_df.collect()] == [
        "1.0001",
        "-1.0001",
        "0.3333",
        None,
    ]

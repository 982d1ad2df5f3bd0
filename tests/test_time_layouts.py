"""Test declared timestamp formats and the recovery counts a load computes before deduplication."""

from orderloom.operators.cleaning import TIMES_RECOVERED, recover_times
from orderloom.plans.rehearsals import DECLARED_TIMESTAMP_FORMATS
from orderloom.tables import REVIEWS
from tests.helpers import make_raw_records, make_review

RECOVERABLE_TIMESTAMPS = {
    "02/01/2018 10:00": "2018-01-02 10:00:00",
    " 2017-10-15 00:30  ": "2017-10-15 00:30:00",
    "2020/02/29": "2020-02-29 00:00:00",
    "0001/01/01": "0001-01-01 00:00:00",
    "1582/10/10": "1582-10-10 00:00:00",
}
# Synthetic near misses: each deviates slightly from a declared format or is not a valid date or time.
UNRECOVERABLE_TIMESTAMPS = [
    "2/1/2018 10:00",
    "02/01/18 10:00",
    "31/02/2018 10:00",
    "02/01/2018 24:00",
    "02/01/2018",
    "2018-01-02 10:60",
    "2018-01-02T10:00",
    "2018/02/29",
    "0000/01/01",
    "+02018/01/02",
    "-2018/01/02",
    "12018/01/02",
    "2018/01/02 10:00",
    "2018/01/02\t",
]


def collect_recovered_timestamps(spark, timestamps, formats):
    raw_df = make_raw_records(
        spark,
        REVIEWS,
        *(make_review("r", "o", created=timestamp) for timestamp in timestamps)
    )
    recovered_df = recover_times(raw_df, REVIEWS, formats).select(
        "review_creation_date", TIMES_RECOVERED
    )
    return [tuple(row) for row in recovered_df.collect()]


def test_timestamp_recovery_requires_exact_format_match(spark, unusual_session):
    unchanged = [*UNRECOVERABLE_TIMESTAMPS, None, "NA", "2018-01-02 10:00:00.5"]
    expected = [(iso, 1) for iso in RECOVERABLE_TIMESTAMPS.values()] + [
        (timestamp, 0) for timestamp in unchanged
    ]
    assert (
        collect_recovered_timestamps(
            spark, [*RECOVERABLE_TIMESTAMPS, *unchanged], DECLARED_TIMESTAMP_FORMATS
        )
        == expected
    )


def test_timestamp_recovery_leaves_parseable_values_unchanged(spark):
    result = collect_recovered_timestamps(
        spark, ["2018-01-02", "2018-13-02"], ["yyyy-dd-MM"]
    )
    assert result == [("2018-01-02", 0), ("2018-02-13 00:00:00", 1)]

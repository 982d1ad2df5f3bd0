"""Compare jobs that are fully or partly expressible in SQL with their reference queries on a generated corpus."""

import pytest

from orderloom.llm import queries, queries_sql
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql, learned",
    [
        (queries.substring_dedup, queries_sql.DEDUPLICATED_PASSAGES, []),
        (queries.minhash_near_dedup, queries_sql.NEAR_DUPLICATE_GROUPS, []),
        (
            queries.quality_rules,
            queries_sql.TEXT_COUNTS,
            ["kept", "quality", "objections"],
        ),
    ],
    ids=["passages", "groups", "counts"],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql, learned):
    assert_matches_sql(job(spark, corpus_dir).drop(*learned), sql, corpus_dir)

"""Test that chunked BPE encoding matches tiktoken and round-trips losslessly."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import bpe, queries
from orderloom.session import create_local_df
from tests.helpers import to_multiset, read_parquet_rows
from tests.llm.corpora import documents, make_edge_case_rows


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=500)
@given(st.text("'lsre!1é  \n", max_size=60), st.integers(1, 9), st.integers(0, 6))
def test_merged_chunk_scans_match_single_scan_boundaries(text, chunk_chars, overlap):
    starts = range(0, len(text), chunk_chars)
    scans = [
        (start, bpe.get_pre_token_sizes(text[start:][: chunk_chars + overlap]))
        for start in starts
    ]
    assert (
        bpe.merge_chunk_scans(text, scans).tolist()
        == bpe.get_pre_token_sizes(text).tolist()
    )


def test_short_and_long_pre_tokens_merge_by_rank(vocabulary, expected_ids):
    rng = random.Random(1)
    pre_tokens = [
        "".join(rng.choices(alphabet, k=n))
        for n in range(1, 150)
        for alphabet in ("a", "theé")
    ]
    actual = vocabulary.encode(pa.array(pre_tokens).cast(pa.binary()))
    assert actual.to_pylist() == [expected_ids(pre_token) for pre_token in pre_tokens]


@pytest.mark.parametrize("chunk_chars, overlap", [(32_768, 256), (50, 8), (31, 0)])
def test_edge_cases_round_trip_for_any_chunk_size(
    spark, vocabulary, expected_ids, chunk_chars, overlap
):
    encoded_df = bpe.encode(
        documents(spark, make_edge_case_rows()), vocabulary, chunk_chars, overlap
    )
    actual = bpe.decode(encoded_df, vocabulary).collect()
    assert to_multiset(
        (row.doc_id, row.decoded, *row.token_ids) for row in actual
    ) == to_multiset(
        (doc_id, (text or "").encode(), *expected_ids(text))
        for doc_id, text in make_edge_case_rows()
    )


def test_encodes_long_text_with_alternating_character_widths(
    spark, vocabulary, expected_ids
):
    text = "a😀" * 40_000
    [row] = bpe.encode(documents(spark, [(1, text)]), vocabulary).collect()
    assert row.token_ids == expected_ids(text)


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, vocabulary):
    rows = [[[vocabulary.ranks[b"\xc3"]]], [None], [[-1]], [[0, 10**6]], [[None]]]
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "token_ids array<int>"), vocabulary
    )
    assert to_multiset(decoded_df.select("decoded")) == to_multiset(
        [[b"\xc3"], [b""], [None], [None], [None]]
    )


def test_round_trip_job_matches_tiktoken_on_generated_corpus(
    spark, corpus_dir, expected_ids
):
    def build_expected_row(doc_id, text, *_):
        token_ids = expected_ids(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = [
        build_expected_row(*row) for row in read_parquet_rows(corpus_dir, "documents")
    ]
    assert to_multiset(queries.bpe_round_trip(spark, corpus_dir)) == to_multiset(
        expected
    )

"""Test suffix-array and substring deduplication against brute-force implementations."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.arrays import factorize
from orderloom.llm.batches import TokenizedWords
from orderloom.llm.blocks import Corpus
from orderloom.llm.substring_dedup import doubling_lengths, remove_repeated_passages
from orderloom.llm.suffix_array import build_suffix_arrays
from orderloom.llm.suffix_dedup import bucket_candidate_runs, remove_repeated_bytes
from tests.helpers import to_multiset, read_parquet_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    perturb_text,
    make_edge_case_rows,
    generate_text,
)


def make_repetitive_rows():
    """Return the edge-case rows, near duplicates, and texts that share a passage in different contexts."""
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 400)
    texts = [
        f"{generate_text(rng, 25)} {passage} {generate_text(rng, 25)}"
        for _ in range(40)
    ]
    texts += [perturb_text(rng, original, 8) for _ in range(5)]
    return [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 999), len(texts)), texts),
    ]


def make_two_letter_rows(separator):
    rng = random.Random(2)
    return [
        (n % 50, separator.join(rng.choices("ab", k=rng.randrange(40))))
        for n in range(60)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=60), min_size=1, max_size=4))
def test_lyndon_grouping_sorts_all_suffixes(texts):
    texts, expected = [[*text, 0] for text in texts], []
    for text in texts:
        sort_keys = [
            symbol or position - len(text) for position, symbol in enumerate(text)
        ]
        order = sorted(range(len(text)), key=lambda start: sort_keys[start:])
        expected += [len(expected) + start for start in order]
    actual = build_suffix_arrays(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    assert actual.tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "B", "é", "\0", "x" * 7, "y" * 62, *" \t\r\x1c"])
        )
    )
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    words = TokenizedWords.of(pa.array(texts, pa.string()), lower=True)
    expected = [word for text in texts for word in text.encode().lower().split()]
    assert words.take(np.arange(len(expected))).to_pylist() == expected
    assert words.per_text.tolist() == [len(text.encode().split()) for text in texts]
    unique_hashes, codes = factorize(words.hashes())
    assert len(unique_hashes) == len(set(expected)) == len(set(zip(expected, codes)))


@pytest.mark.parametrize(
    "rows, window", [(make_repetitive_rows(), 200), (make_two_letter_rows(""), 11)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, many_blocks, rows, window):
    expected = brute_force.deduplicate_bytes([text for _, text in rows], window)
    actual = remove_repeated_bytes(documents(spark, rows), window).collect()
    assert to_multiset(
        (r.doc_id, r.kept_bytes, *r.spans) for r in actual
    ) == to_multiset(
        (doc_id, kept_bytes, *spans)
        for (doc_id, _), (kept_bytes, spans) in zip(rows, expected)
    )
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in actual)


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    docs = documents(spark, [(1, "<shared é>"), (2, "[shared è]")])
    result_df = remove_repeated_bytes(docs, window=4).select("text", "kept_bytes")
    assert to_multiset(result_df) == to_multiset([("<>", b"<\xa9>"), ("[]", b"[\xa8]")])


def test_passage_shared_by_all_texts_does_not_skew_buckets(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    texts = (
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for _ in range(900)
    )
    docs = documents(spark, enumerate(texts))
    runs_df = (
        bucket_candidate_runs(Corpus.of(docs, docs.doc_id), 200)
        .select("home", "piece")
        .distinct()
    )
    assert max(size for _, size in runs_df.groupBy("home").count().collect()) < 90


@pytest.mark.parametrize(
    "rows, window",
    [
        (make_repetitive_rows(), 20),
        (make_two_letter_rows(" "), 11),
        (make_two_letter_rows("\n"), 3),
    ],
)
def test_remove_repeated_passages_matches_brute_force(spark, many_blocks, rows, window):
    expected = brute_force.deduplicate_passages(rows, window)
    actual = remove_repeated_passages(documents(spark, rows), window).collect()
    assert to_multiset((r.doc_id, r.text, *r.spans) for r in actual) == to_multiset(
        (doc_id, kept_text, *spans)
        for (doc_id, _), (kept_text, spans) in zip(rows, expected)
    )


def test_doubling_lengths_at_most_double_at_each_step():
    assert (doubling_lengths(20, 5), doubling_lengths(50, 5)) == (
        [5, 10, 20],
        [4, 7, 13, 25, 50],
    )


def test_suffix_array_job_matches_brute_force_on_generated_corpus(spark, corpus_dir):
    doc_ids, texts, *_ = zip(*read_parquet_rows(corpus_dir, "documents"))
    deduplicated = brute_force.deduplicate_bytes(texts, 200)
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(n for _, n in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (kept_bytes, spans) in zip(doc_ids, texts, deduplicated)
    ]
    assert to_multiset(queries.suffix_array_dedup(spark, corpus_dir)) == to_multiset(
        expected
    )

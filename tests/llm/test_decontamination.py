"""Test spaced-seed matching against brute-force window comparison. The benchmark items are synthetic."""

import random
import re
from itertools import combinations

import pytest

from orderloom.llm import decontamination, queries
from orderloom.llm.decontamination import find_contamination
from orderloom.session import create_local_df
from tests.helpers import to_multiset, read_parquet_rows, get_physical_plan
from tests.llm.brute_force import sliding_windows
from tests.llm.corpora import documents, perturb_text, generate_text

BENCHMARK_WORDS = [f"w{n}" for n in range(13)]


def benchmark(spark, rows):
    return create_local_df(spark, list(rows), "item_id long, text string")


def has_matching_window(text, item):
    doc_tokens, item_tokens = (
        re.findall(r"\w+", value.upper()) for value in (text, item)
    )
    doc_windows = sliding_windows([None] * 3 + doc_tokens + [None] * 3, 13)
    pairs = (
        (doc_window, item_window)
        for doc_window in doc_windows
        for item_window in sliding_windows(item_tokens, 13)
    )
    return any(sum(a != b for a, b in zip(*pair)) <= 3 for pair in pairs)


def test_matches_with_three_substitutions_but_not_four(spark):
    patterns = [
        positions for count in (3, 4) for positions in combinations(range(13), count)
    ]
    rows = [
        (len(p), " ".join("x" if n in p else w for n, w in enumerate(BENCHMARK_WORDS)))
        for p in patterns
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(0, " ".join(BENCHMARK_WORDS))])
    )
    assert to_multiset(result_df.select("doc_id", "contaminated")) == {
        (3, True): 286,
        (4, False): 715,
    }


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_perturbed_passages_match_brute_force(
    spark, many_blocks, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", max_broadcast)
    rng = random.Random(1)
    items = [generate_text(rng, 25) for _ in range(3)]
    passages = [
        perturb_text(rng, rng.choice(items), rng.randrange(10)) for _ in range(100)
    ]
    texts = [
        f"{generate_text(rng, n % 5)} {text} {generate_text(rng, n % 7)}"
        for n, text in enumerate(passages)
    ]
    docs = documents(spark, enumerate(texts))
    result_df = find_contamination(docs, benchmark(spark, enumerate(items)))
    expected = [
        any(has_matching_window(text, item) for item in items) for text in texts
    ]
    assert 20 < sum(expected) < 90
    assert to_multiset(result_df.select("doc_id", "contaminated")) == to_multiset(
        enumerate(expected)
    )
    assert ("BroadcastExchange" in get_physical_plan(result_df)) == bool(max_broadcast)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_overlaps_for_duplicate_short_and_null_items(spark):
    long_item = " ".join(BENCHMARK_WORDS)
    short_item = "what is the capital of made up land"
    items = [
        (7, long_item),
        (3, long_item),
        (None, short_item),
        (4, "too short"),
        (5, None),
    ]
    texts = [
        f"Look: {', '.join(BENCHMARK_WORDS).upper()}!",
        f"so {short_item}?",
        short_item[5:],
        "too short",
        None,
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    overlaps = [row.overlaps for row in result_df.orderBy("doc_id").collect()]
    assert overlaps == [[(3, 1, 13)], [(None, 1, 8)], [], [], []]


def test_job_flags_exactly_the_documents_with_injected_items(spark, corpus_dir):
    items = [text.upper() for _, text in read_parquet_rows(corpus_dir, "benchmark")]
    texts_by_id = {
        row[0]: row[1].upper() for row in read_parquet_rows(corpus_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in texts_by_id.items()
    ]
    result_df = queries.benchmark_decontamination(spark, corpus_dir)
    assert to_multiset(result_df.select("doc_id", "contaminated")) == to_multiset(
        expected
    )

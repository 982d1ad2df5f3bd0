"""Brute-force reference implementations that compute the expected output of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby


def split_words(text, lower=False):
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def sliding_windows(sequence, length):
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def flags_to_spans(flags):
    spans, start = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        if flag:
            spans.append((start, length))
        start += length
    return spans


def deduplicate_bytes(texts, window):
    """Yield the remaining bytes and removed spans of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        ngram for data in encoded for ngram in sliding_windows(data, window)
    )
    for data in encoded:
        removed = bytearray(len(data))
        for start, ngram in enumerate(sliding_windows(data, window)):
            if counts[ngram] > 1:
                removed[start : start + window] = b"\x01" * window
        yield bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        ), flags_to_spans(removed)


def deduplicate_passages(rows, window):
    """Yield the deduplicated text and removed spans of each (id, text) row."""
    rows = [
        (float("inf") if i is None else i, tuple(split_words(text))) for i, text in rows
    ]
    min_id_by_ngram = {}
    for doc_id, words in sorted(rows):
        for ngram in sliding_windows(words, window):
            min_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, words in rows:
        removed, seen = [False] * len(words), set()
        for start, ngram in enumerate(sliding_windows(words, window)):
            if ngram in seen or min_id_by_ngram[ngram] < doc_id:
                removed[start : start + window] = [True] * window
            seen.add(ngram)
        yield " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        ), flags_to_spans(removed)


def get_shingles(text, length):
    words = tuple(split_words(text, lower=True))
    return set(sliding_windows(words, min(length, len(words)))) if words else set()


def find_near_duplicate_components(texts_by_id, length, threshold_percent=80):
    """Map each id to the smallest id in its connected component, comparing all pairs that share a shingle."""
    shingle_sets = {
        doc_id: get_shingles(text, length) for doc_id, text in texts_by_id.items()
    }
    ids_by_shingle = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in shingle_sets}
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            ids_by_shingle[shingle].append(doc_id)

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    groups = set(map(tuple, ids_by_shingle.values()))
    for left, right in {pair for group in groups for pair in combinations(group, 2)}:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        if min_root != max_root:
            n_shared = len(shingle_sets[left] & shingle_sets[right])
            if 100 * n_shared >= threshold_percent * (
                len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
            ):
                parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in shingle_sets}


def text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )

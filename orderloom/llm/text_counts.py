"""Text statistics computed as per-row Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from orderloom.llm.frames import bind_once

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…。！？"'”»)]\s*$"""


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")


def compute_text_stats(text: Column, words: Column) -> Column:
    """Return a struct of word, character-class and line counts for the text."""
    non_lowercase = regexp_replace(text, rf"[{WHITESPACE_CHARS}\p{{Ll}}]+", "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    word_hashes = transform(words, lambda word: xxhash64(word))

    def build_stats(chars: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_matches(chars, SYMBOL_PATTERN),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_lines": size(lines),
            "n_ended_lines": size(F.filter(lines, _has_sentence_ending)),
            "n_distinct_words": size(array_distinct(word_hashes)),
            "n_lone_marks": _count_matches(text, r" \p{Punct}+(?= )"),
            "n_capitals": _count_matches(chars, r"\p{Lu}"),
            "n_digits": _count_matches(chars, r"\p{N}"),
            "n_non_letters": _count_matches(chars, r"[^\p{L}\p{M}]"),
            "n_exclamations": _count_matches(chars, "!"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    return bind_once(
        non_lowercase,
        lambda chars: bind_once(lines, lambda lines: build_stats(chars, lines)),
    )


def repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams, comparing n-grams by their 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(*(words[start + offset] for offset in range(ngram_size)))
        return struct(ngram_hash.alias("key"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + step)["key"] for step in (-1, 1)
            )
            return (ngram["key"] == prev_hash) | (ngram["key"] == next_hash)

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + ngram_size - 1)
        )
        return size(array_distinct(flatten(positions)))

    ngrams = transform(sequence(lit(0), size(words) - ngram_size), hash_ngram)
    count = when(
        size(words) > ngram_size, bind_once(sort_array(ngrams), count_covered_words)
    )
    return count.otherwise(0).cast("long")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two count columns, returning null if the denominator is 0."""
    return try_divide(numerator, denominator)


def word_variety() -> Column:
    """Return the root type-token ratio, a lexical diversity measure fairly robust to length."""
    return try_divide("n_distinct_words", sqrt("n_words"))


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _has_sentence_ending(line: Column) -> Column:
    return right(rtrim(line), lit(2)).rlike(SENTENCE_END_PATTERN)

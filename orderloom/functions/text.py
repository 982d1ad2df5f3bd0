"""Text normalization and word tokenization for labels, ids and review text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    upper,
    when,
)


def fold_case_and_accents(text: Column) -> Column:
    """Normalize text for case- and accent-insensitive comparison.

    Whitespace and invisible characters stay significant, whereas a collation would ignore some.
    Lowercasing and then uppercasing also unifies letters with two lowercase forms, such as sigma.
    """
    unaccented = regexp_replace(
        translate(text, *_build_accent_mapping()), r"\p{Mn}", ""
    )
    is_ascii = length(text) == octet_length(text)
    return upper(lower(when(is_ascii, text).otherwise(unaccented)))


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenize text into lowercase runs of letters and combining marks, preserving order."""
    return regexp_extract_all(
        lower(text), lit(rf"[\p{{L}}\p{{M}}]{{{min_length},}}+"), 0
    )


def review_text() -> Column:
    """Concatenate the review title and message with a space so that no word spans both."""
    return concat_ws(" ", "review_comment_title", "review_comment_message")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the precomposed accented Unicode characters and their matching base characters."""
    base_by_char = {}
    for character in map(chr, range(0x80, 0x10000)):
        base, *marks = unicodedata.normalize("NFD", character)
        if marks and all(unicodedata.category(mark) == "Mn" for mark in marks):
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())

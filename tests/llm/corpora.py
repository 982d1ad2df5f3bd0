"""Small test corpora. All text, including the malformed text, is synthetic."""

import random

from orderloom.session import create_local_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ing ble".split(),
    "de": "ch sch ung keit ber ein ver ge zu lich tz pf ä ö ü ß".split(),
    "ru": "ст но то на ен ов ни ра во ко жи щу".split(),
}
STOP_WORDS = {"en": "the of and to", "de": "der die und den", "ru": "и в не"}

# Column names that the operators use internally and that may collide with input columns.
INTERNAL_COLUMN_NAMES = (
    "row result extras key block node root digest size bucket tokens counts votes host path number "
    "evidence features label terms scans alignments trains receiver document a.b `odd`"
).split()


def generate_text(rng, n_words, lang="en"):
    """Generate `n_words` random words, formatted as sentences and lines."""

    def generate_word(position):
        if rng.random() < 0.3:
            word = rng.choice(STOP_WORDS[lang].split())
        else:
            word = "".join(rng.choices(SYLLABLES[lang], k=3))
        ends_sentence = position % 10 == 9 or position == n_words - 1
        return (
            (word.title() if position % 10 == 0 else word)
            + "." * ends_sentence
            + " \n"[position % 40 == 39]
        )

    return "".join(map(generate_word, range(n_words))).strip()


def perturb_text(rng, text, n_edits):
    """Return the text with `n_edits` random word substitutions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], [f"edit{rng.randrange(10**6)}"]]
        )
    return " ".join(words)


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, empty and very long texts, duplicate ids and duplicate rows."""
    rng = random.Random(0)
    shared_passage = generate_text(rng, 90)
    duplicate_text = generate_text(rng, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "word"),
        (5, "WORD"),
        (6, "12 + 34 = 46 !?"),
        (7, "no\xa0break É\x00 é́ 😀😀 日本語 \x1c\x85 it's <|endoftext|>  \n\n "),
        (8, f"{generate_text(rng, 60)} {shared_passage}"),
        (
            9,
            f"{generate_text(rng, 20_000)}\n{shared_passage}\n{generate_text(rng, 30)}",
        ),
        (10, "é" * 3_000),
        (11, "again " * 500),
        (12, duplicate_text),
        (12, duplicate_text),
        (12, generate_text(rng, 55, "de")),
        (None, shared_passage),
        (None, None),
        (-(2**63), generate_text(rng, 80, "ru")),
    ]


def documents(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, text string").coalesce(3)

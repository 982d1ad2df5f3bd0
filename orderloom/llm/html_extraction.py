"""Extract the main content of web pages by classifying their text blocks in two passes.

The first pass classifies each block independently by link density, length and stop-word density.
The second labels short or ambiguous blocks from their nearest neighbours labelled good or bad.
See Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). Blocks that
the markup identifies as boilerplate (menus, comments, etc.) are dropped first, whatever their text.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from orderloom.llm.batches import make_sliced_udf, to_struct_array
from orderloom.llm.frames import text_or_empty, expand_struct
from orderloom.llm.html_blocks import TextBlock, extract_text_blocks

GOOD = "good"
LIKELY = "likely"
UNSURE = "unsure"
BAD = "bad"

STOP_WORD_LANGUAGES = (
    "dutch",
    "english",
    "french",
    "german",
    "italian",
    "portuguese",
    "spanish",
)
MAX_LINK_DENSITY = 0.33
MAX_LINK_DENSITY_IN_ARTICLE = 0.7
SHORT_CHARS, LONG_CHARS = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.05, 0.2
MIN_ARTICLE_SHARE = 0.25
SENTENCE_TERMINATORS = tuple('.!?…。！？"”»')

Neighbour = tuple[TextBlock, str] | None


def extract_main_text(
    pages: DataFrame, stop_words: Iterable[str] | None = None
) -> DataFrame:
    """Add the main `text` of each full `html` page, and its length in code points as `n_chars`.

    Blocks are separated by a blank line, and whitespace within a block collapses to a single space.
    A null page, or one without main text, gives an empty string. Malformed HTML is parsed best-effort.
    Rows are processed independently. `stop_words` defaults to Spark's lists for `STOP_WORD_LANGUAGES`.
    """
    if stop_words is None:
        stop_word_lists = map(
            StopWordsRemover.loadDefaultStopWords, STOP_WORD_LANGUAGES
        )
        stop_words = (word for words in stop_word_lists for word in words)
    stop_word_set = frozenset(word.lower() for word in stop_words)

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = pa.array(
            [main_text(html, stop_word_set) for html in pages.to_pylist()], pa.string()
        )
        return to_struct_array(
            text=texts, n_chars=pc.utf8_length(texts).cast(pa.int64())
        )

    html = make_valid_utf8(text_or_empty("html"))
    return expand_struct(
        pages, make_sliced_udf(extract_batch, "text string, n_chars long")(html)
    )


def main_text(html: str, stop_words: frozenset[str]) -> str:
    blocks = [block for block in extract_text_blocks(html) if not block.is_furniture]
    article_blocks = _find_article_blocks(blocks) or _find_title_section(blocks)
    blocks = article_blocks or blocks
    labels = [
        classify_context_free(block, stop_words, in_article=bool(article_blocks))
        for block in blocks
    ]
    labels = classify_with_context(blocks, labels)
    return "\n\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def classify_context_free(
    block: TextBlock, stop_words: frozenset[str], in_article: bool
) -> str:
    """Label a block on its own. In an article, low stop-word density alone never makes it bad."""
    if block.link_density > (
        MAX_LINK_DENSITY_IN_ARTICLE if in_article else MAX_LINK_DENSITY
    ):
        is_title_or_paragraph = block.element.tag == "h1" or _is_paragraph(block)
        return UNSURE if in_article and is_title_or_paragraph else BAD
    if "©" in block.text and not in_article and len(block.text) < LONG_CHARS:
        return BAD
    if len(block.text) < SHORT_CHARS:
        return UNSURE
    words = block.text.lower().split()
    stop_word_density = sum(map(stop_words.__contains__, words)) / len(words)
    if stop_word_density >= MANY_STOP_WORDS:
        return GOOD if len(block.text) >= LONG_CHARS else LIKELY
    return (
        UNSURE
        if stop_word_density >= FEW_STOP_WORDS or in_article or block.element.tag == "p"
        else BAD
    )


def classify_with_context(blocks: list[TextBlock], labels: list[str]) -> list[str]:
    """Label undecided blocks from their neighbours. If none is good, undecided prose counts as good."""
    if GOOD not in labels:
        labels = [
            (
                GOOD
                if label == LIKELY or label == UNSURE and _is_paragraph(block)
                else label
            )
            for block, label in zip(blocks, labels)
        ]
    labelled = list(zip(blocks, labels))
    neighbour_pairs = zip(
        _iter_previous_decided(labelled),
        reversed(list(_iter_previous_decided(labelled[::-1]))),
    )
    return [
        (
            label
            if label in (GOOD, BAD)
            else _label_from_neighbours(block, label, *neighbours)
        )
        for (block, label), neighbours in zip(labelled, neighbour_pairs)
    ]


def _label_from_neighbours(
    block: TextBlock, label: str, before: Neighbour, after: Neighbour
) -> str:
    """Return the neighbours' label if they agree. Otherwise, require further evidence for good."""
    by_label = {
        neighbour[1]: neighbour[0] for neighbour in (before, after) if neighbour
    }
    if BAD not in by_label or GOOD not in by_label:
        return BAD if BAD in by_label else GOOD
    if block.is_heading:
        return after[1]
    in_good_container, in_bad_container = (
        by_label[neighbour_label].element.container is block.element.container
        for neighbour_label in (GOOD, BAD)
    )
    return (
        GOOD
        if label == LIKELY
        or in_good_container
        and (_is_paragraph(block) or not in_bad_container)
        else BAD
    )


def _iter_previous_decided(
    labelled: list[tuple[TextBlock, str]],
) -> Iterator[Neighbour]:
    last_decided = None
    for block, label in labelled:
        yield last_decided
        if label in (GOOD, BAD):
            last_decided = block, label


def _find_article_blocks(blocks: list[TextBlock]) -> list[TextBlock]:
    """Return the title and the blocks in article (or else main) elements, unless only teasers."""
    page_chars = sum(len(block.text) for block in blocks)
    for is_inside in (lambda element: element.article, lambda element: element.main):
        candidates = [block for block in blocks if is_inside(block.element)]
        if any(block.element.tag == "h1" for block in candidates):
            return candidates
        if (
            sum(len(block.text) for block in candidates)
            > MIN_ARTICLE_SHARE * page_chars
        ):
            return [b for b in blocks if is_inside(b.element) or b.element.tag == "h1"]
    return []


def _find_title_section(blocks: list[TextBlock]) -> list[TextBlock]:
    """Return the blocks of the title's nearest ancestor with enough text, unless it has them all."""
    titles = [block.element for block in blocks if block.element.tag == "h1"]
    if len(titles) != 1:
        return []
    page_chars = sum(
        len(block.text) for block in blocks if block.link_density <= MAX_LINK_DENSITY
    )
    section = titles[0]
    while section.parent and section.parent.parent:
        section, child = section.parent, section
        if section.chars > max(child.chars, MIN_ARTICLE_SHARE * page_chars):
            section_blocks = [block for block in blocks if section.holds(block.element)]
            sizes = [
                len(block.text) for block in section_blocks if not block.is_heading
            ]
            if sum(sizes) > (MIN_ARTICLE_SHARE if len(sizes) > 2 else 0.5) * page_chars:
                return section_blocks if len(section_blocks) < len(blocks) else []
    return []


def _is_paragraph(block: TextBlock) -> bool:
    return block.element.tag == "p" and block.text.endswith(SENTENCE_TERMINATORS)

"""Byte-level BPE encoding using overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which separate tasks pre-tokenize as if each started
on a pre-token boundary. A misaligned scan soon resynchronizes: once two scans share a boundary, they
agree from there on. Scans are merged at these boundaries, and the resulting pre-tokens are encoded.
A text that fits in one chunk needs no merging, so it is encoded in its partition without a shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    length,
    lit,
    make_valid_utf8,
    md5,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.llm.arrays import sizes_to_offsets
from orderloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    make_sliced_udf,
    to_struct_array,
)
from orderloom.llm.frames import passthrough_struct, text_or_empty, expand_struct
from orderloom.llm.vocabulary import Vocabulary

# The pre-tokenization pattern that corresponds to the BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A match looks at most this many characters past its end, so a chunk's last boundaries may be wrong.
LOOKAHEAD = 2
SCANS_SCHEMA = "array<struct<start: int, sizes: array<int>>>"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    packed: bool = False,
    and_decode: bool = False,
) -> DataFrame:
    """Add the `token_ids` of each full text, without special tokens, and their count `n_tokens`.

    The ids are an array or, if `packed`, little-endian 32-bit integers as in a training file. With
    `and_decode`, the same pass also adds the output of `decode`. A null text has no ids. Rows are
    encoded independently, and neither `chunk_chars` nor `overlap` affects the ids.
    """
    if chunk_chars < 1 or overlap < 0:
        raise ValueError("chunks need at least one character, and cannot leave gaps")

    def merge_and_encode(texts: pa.Array, scans: pa.Array) -> pa.Array:
        sizes = [
            merge_chunk_scans(
                text,
                (
                    (s["start"].as_py(), s["sizes"].values.to_numpy())
                    for s in text_scans
                ),
            )
            for text, text_scans in zip(texts.to_pylist(), scans)
        ]
        pre_tokens = _split_texts(texts, np.concatenate(sizes)).dictionary_encode()
        ids = vocabulary.encode(pre_tokens.dictionary).take(pre_tokens.indices)
        token_counts = np.diff(
            ids.offsets.to_numpy()[
                sizes_to_offsets([len(text_sizes) for text_sizes in sizes])
            ]
        )
        ids = to_list_array(ids.flatten(), token_counts)
        return to_struct_array(
            token_ids=_pack_token_ids(ids) if packed else ids,
            n_tokens=token_counts.astype(np.int64),
            **({"decoded": vocabulary.decode(ids)} if and_decode else {}),
        )

    result_types = {
        "token_ids": "binary" if packed else "array<int>",
        "n_tokens": "long",
    }
    result_types |= {"decoded": "binary"} if and_decode else {}
    text = make_valid_utf8(text_or_empty()).alias("text")
    join_key = struct(xxhash64("doc_id"), md5(text)).alias("key")
    keyed_df = docs.select(
        passthrough_struct(docs.columns, result_types), join_key, text
    )
    is_long = length("text") > chunk_chars
    short_df = keyed_df.filter(~is_long).withColumn("scans", array().cast(SCANS_SCHEMA))
    long_df = keyed_df.filter(is_long).join(
        _scan_chunks(keyed_df.filter(is_long), chunk_chars, overlap), "key"
    )
    encode_udf = make_sliced_udf(
        merge_and_encode, ", ".join(map(" ".join, result_types.items()))
    )
    encoded_df = short_df.unionByName(long_df).select(
        "row", encode_udf(col("text"), col("scans")).alias("new")
    )
    return encoded_df.select("row.*", "new.*")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded`, as raw bytes because a token may end mid-character.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """
    decode_udf = make_sliced_udf(
        lambda ids: to_struct_array(decoded=vocabulary.decode(ids)), "decoded binary"
    )
    return expand_struct(encoded_df, decode_udf(col("token_ids")))


def get_pre_token_sizes(text: str) -> np.ndarray:
    """Return the length in characters of each split pattern match. The matches cover the text."""
    return np.fromiter(map(len, regex.findall(SPLIT_PATTERN, text)), np.int32)


def merge_chunk_scans(text: str, scans: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Merge ordered (start, sizes) chunk scans into the result of `get_pre_token_sizes(text)`."""
    scans = list(scans)
    if not scans:
        return get_pre_token_sizes(text)
    return np.diff(np.concatenate([[0], *_resolve_boundaries(text, scans)]))


def _resolve_boundaries(
    text: str, scans: list[tuple[int, np.ndarray]]
) -> Iterator[np.ndarray]:
    """Yield each scan's boundaries after a confirmed one. If it has none, as when a pre-token is
    longer than the overlap, rescan from the last confirmed boundary until the two align.
    """
    pattern = regex.compile(SPLIT_PATTERN)
    last_confirmed = 0
    for start, sizes in scans:
        bounds = start + sizes_to_offsets(sizes)
        if bounds[-1] < len(text):
            bounds = bounds[bounds < bounds[-1] - LOOKAHEAD]
        while (index := bounds.searchsorted(last_confirmed)) < len(
            bounds
        ) and last_confirmed < bounds[-1]:
            is_aligned = bounds[index] == last_confirmed
            confirmed = (
                bounds[index + 1 :]
                if is_aligned
                else [pattern.match(text, last_confirmed).end()]
            )
            last_confirmed = int(confirmed[-1])
            yield confirmed


def _scan_chunks(df: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Pre-tokenize each text's chunks, distributed over all tasks, and collect `scans` per `key`."""

    def pre_tokenize(chunks: pa.Array) -> pa.Array:
        sizes = [get_pre_token_sizes(chunk) for chunk in chunks.to_pylist()]
        return to_list_array(
            np.concatenate(sizes), [len(chunk_sizes) for chunk_sizes in sizes]
        )

    # Use possessive quantifiers, or Java's regex engine would recurse at each non-BMP character.
    chunk_pattern = rf"(?s)(?=(.{{1,{chunk_chars + overlap}}}+)).{{1,{chunk_chars}}}+"
    chunks_df = df.select(
        "key", posexplode(regexp_extract_all("text", lit(chunk_pattern), 1))
    )
    start = (col("pos") * chunk_chars).alias("start")
    sizes = make_sliced_udf(pre_tokenize, "array<int>")(col("col")).alias("sizes")
    scans_df = chunks_df.distinct().select("key", struct(start, sizes).alias("scan"))
    return scans_df.groupBy("key").agg(sort_array(collect_list("scan")).alias("scans"))


def _split_texts(texts: pa.Array, sizes: np.ndarray) -> pa.BinaryArray:
    """Split the texts' UTF-8 bytes into consecutive pieces, with `sizes` given in characters."""
    data, _ = flatten_bytes(texts)
    character_starts = np.append(data & 0xC0 != 0x80, True).nonzero()[0]
    return to_binary_array(data, np.diff(character_starts[sizes_to_offsets(sizes)]))


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
    return to_binary_array(data, 4 * ids.value_lengths().to_numpy())

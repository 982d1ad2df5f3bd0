"""Byte-level BPE vocabulary that encodes pre-tokens to token ids and decodes ids to bytes."""

from __future__ import annotations

import base64
import heapq
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import sizes_to_offsets
from orderloom.llm.batches import flatten_bytes, to_list_array

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
NO_MERGE = np.iinfo(np.int32).max
# Pieces shorter than this use a vectorized, quadratic-time merge. Longer ones use a heap.
LONG_PIECE_BYTES = 64


class Vocabulary:
    """Mapping between byte tokens and ranks. A rank is both the token id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.ranks = ranks
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * len(self.tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(np.fromiter(merges, np.int64))
        self.merged = np.array([*merges.values(), NO_MERGE], np.int32)

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from `TOKENIZER_DIR`."""
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each pre-token by direct lookup, falling back to BPE merges, lowest rank first."""
        data, sizes = flatten_bytes(pieces)
        offsets = sizes_to_offsets(sizes)
        ids = np.full(len(data), NO_MERGE, np.int32)
        ids[offsets[:-1]] = (
            pc.index_in(pieces, self.tokens).fill_null(NO_MERGE).to_numpy()
        )
        is_unknown = ids[offsets[:-1]] == NO_MERGE
        for index in (is_unknown & (sizes >= LONG_PIECE_BYTES)).nonzero()[0]:
            merged_ids = self._merge_long(pieces[index].as_py())
            ids[offsets[index] :][: len(merged_ids)] = merged_ids
        is_short = is_unknown & (sizes < LONG_PIECE_BYTES)
        self._merge_short(data, offsets[:-1][is_short], sizes[is_short], ids)
        is_token = ids != NO_MERGE
        return to_list_array(
            ids[is_token], np.diff(sizes_to_offsets(is_token)[offsets])
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains an out-of-vocabulary id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge short pieces and write the results into `ids` at each piece's start offset.

        Pieces are batched by width, widest first. Each merge moves a piece into the next batch.
        """
        max_width = sizes.max(initial=1)
        parts = np.empty((0, max_width), np.int32)
        offsets = starts[:0]
        for width in range(max_width, 1, -1):
            new_offsets = starts[sizes == width]
            columns = np.arange(width)
            parts = np.concatenate(
                [parts, self.byte_ids[data[new_offsets[:, None] + columns]]]
            )
            offsets = np.concatenate([offsets, new_offsets])
            pairs = parts[:, :-1] * np.int64(len(self.tokens)) + parts[:, 1:]
            pair_ranks = self.merged[self.pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            rows = np.arange(len(parts))
            merge_pos = pair_ranks.argmin(axis=1)
            min_ranks = pair_ranks[rows, merge_pos]
            done = min_ranks == NO_MERGE
            ids[offsets[done, None] + columns] = parts[done]
            parts[rows, merge_pos] = min_ranks
            keep_mask = (columns != merge_pos[:, None] + 1) & ~done[:, None]
            parts = parts[keep_mask].reshape(-1, width - 1)
            offsets = offsets[~done]

    def _merge_long(self, piece: bytes) -> list[int]:
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        candidates = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(piece):
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, boundary, end))

        for boundary in range(len(piece)):
            push_candidate(boundary)
        while candidates:
            _, start, boundary, end = heapq.heappop(candidates)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self.ranks[piece[start:end]] for start, end in end_by_start.items()]

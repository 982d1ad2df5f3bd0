"""Corpus-wide aggregation of words and windows, without shuffling one row per occurrence.

A corpus is stored as blocks of a few megabytes of text. Each block pre-aggregates its keys and
sends them to the shards that own them, as one message (a row of compressed arrays) per shard. A
shard merges its input and replies in the same order, so positions are never shuffled. A shard gets
one record per key and block regardless of frequency, and skewed ids or texts cannot inflate a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from orderloom.llm.arrays import find_equal_runs
from orderloom.llm.batches import slices
from orderloom.llm.frames import materialize, text_or_empty
from orderloom.session import union_all
from orderloom.sources.folders import Location

BLOCK_BYTES_SETTING = "spark.orderloom.llm.blockBytes"
SHARD_RECORDS_SETTING = "spark.orderloom.llm.shardRecords"
DEFAULT_BLOCK_BYTES = 4 << 20
DEFAULT_SHARD_RECORDS = 2_000_000
BYTES_PER_WORD = 5

MESSAGE_SCHEMA = "kind string, receiver long, sender long, payload binary"
# Parquet options for large, already compressed rows. Small row groups keep the files splittable.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

Records = SimpleNamespace


class RecordLayout:
    """The schema of a record kind: its name, and its fields with their NumPy dtypes."""

    def __init__(self, kind: str, **fields: type):
        self.kind = kind
        self.fields = {name: np.dtype(dtype) for name, dtype in fields.items()}

    def pack(
        self, sender: int, receivers: np.ndarray | int, **values: np.ndarray
    ) -> pa.Table:
        """Serialize records into one message per receiver. They must be sorted by ascending receiver.

        Values are split into byte planes: all first bytes, then all second bytes, and so on up to
        the highest byte in use. Small and sorted integers then compress to almost nothing.
        """
        field_planes = [
            _split_byte_planes(np.asarray(values[name], self.fields[name]))
            for name in self.fields
        ]
        widths = bytes(map(len, field_planes))
        receivers = np.broadcast_to(receivers, field_planes[0].shape[1])
        starts, sizes = find_equal_runs(receivers)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(
                b"".join(
                    [
                        widths,
                        *(
                            plane[start:end]
                            for planes in field_planes
                            for plane in planes
                        ),
                    ]
                )
            )
            for start, end in zip(starts, starts + sizes)
        ]
        return pa.table(
            {
                "kind": pa.repeat(self.kind, len(starts)),
                "receiver": receivers[starts].astype(np.int64),
                "sender": np.full(len(starts), sender, np.int64),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, messages: pa.Table) -> Records:
        """Deserialize the records of this kind, each with its `sender`, sorted by ascending sender."""
        matching_rows = (
            row for row in messages.to_pylist() if row["kind"] == self.kind
        )
        senders = []
        parts = {name: [] for name in self.fields}
        for row in sorted(matching_rows, key=lambda row: row["sender"]):
            content = np.frombuffer(zstandard.decompress(row["payload"]), np.uint8)
            widths = content[: len(self.fields)].tolist()
            planes = iter(content[len(self.fields) :].reshape(sum(widths), -1))
            count = (len(content) - len(widths)) // sum(widths)
            senders.append(np.full(count, row["sender"]))
            for (name, dtype), width in zip(self.fields.items(), widths):
                value_bytes = np.zeros((count, dtype.itemsize), np.uint8)
                for byte_index in range(width):
                    value_bytes[:, byte_index] = next(planes)
                parts[name].append(value_bytes.view(dtype).ravel())
        fields = {
            name: _concat_or_empty(parts[name], dtype)
            for name, dtype in self.fields.items()
        }
        return Records(sender=_concat_or_empty(senders, np.int64), **fields)

    def among(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.where(col("kind") == self.kind)

    def add_up(self, messages_df: DataFrame) -> Records:
        """Sum each field over all records of this kind."""

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in map(self.unpack, batches):
                yield pa.record_batch(
                    {name: getattr(records, name) for name in self.fields}
                )

        arrow_fields = [
            (name, pa.from_numpy_dtype(dtype)) for name, dtype in self.fields.items()
        ]
        records_df = self.among(messages_df).mapInArrow(
            unpack_batches, from_arrow_schema(pa.schema(arrow_fields))
        )
        [totals] = records_df.agg(*map(F.sum, self.fields)).collect()
        return Records(**{name: total or 0 for name, total in zip(self.fields, totals)})


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards, so that sorted hashes give sorted shard ids."""
    return (((keys >> 32) * np.uint64(num_shards)) >> 32).astype(np.int64)


def map_shards(
    func: Callable[[int, pa.Table], pa.Table], *message_dfs: DataFrame
) -> DataFrame:
    """Apply `func` to each receiver's id and incoming messages, and return its output messages."""

    def process_shard(key: tuple, messages: pa.Table) -> pa.Table:
        return func(key[0].as_py(), messages)

    return (
        union_all(message_dfs)
        .groupBy("receiver")
        .applyInArrow(process_shard, MESSAGE_SCHEMA)
    )


def save_messages(messages_df: DataFrame, location: str | Location) -> DataFrame:
    return materialize(messages_df, location, LARGE_ROW_WRITE_OPTIONS)


class Block(NamedTuple):
    """A batch of documents: their UTF-8 texts and a struct of any extra columns needed."""

    number: int
    texts: pa.BinaryArray
    extras: pa.StructArray


@dataclass(frozen=True)
class Corpus:
    """Documents materialized as numbered blocks, so every pass and retry sees the same blocks."""

    blocks: DataFrame
    extras: StructType
    text_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, *extras: Column) -> Corpus:
        """Group the documents into blocks within each partition, without a shuffle."""
        block_bytes = int(
            docs.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(_serialize_block, _rebatch(batches, block_bytes))

        input_df = docs.select(
            text_or_empty().cast("binary").alias("text"),
            struct(*extras).alias("extras"),
        )
        packed_df = input_df.mapInArrow(pack_blocks, "text_bytes long, content binary")
        numbered_df = packed_df.withColumn("block", monotonically_increasing_id())
        blocks_df = materialize(numbered_df, "blocks", LARGE_ROW_WRITE_OPTIONS)
        [(text_bytes,)] = blocks_df.agg(F.sum("text_bytes")).collect()
        return cls(
            blocks_df.drop("text_bytes"),
            input_df.schema["extras"].dataType,
            text_bytes or 0,
        )

    def shards_for(self, num_records: float) -> int:
        """Return the shard count that keeps task memory bounded for about this many records."""
        conf = self.blocks.sparkSession.conf
        return (
            int(
                num_records
                // int(conf.get(SHARD_RECORDS_SETTING, str(DEFAULT_SHARD_RECORDS)))
            )
            + 1
        )

    def per_block(
        self,
        func: Callable[[Block, pa.Table], pa.Table],
        *input_dfs: DataFrame,
        schema: StructType | str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply `func` to each block and the input rows whose `receiver` is that block."""

        def process_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    yield from func(
                        _deserialize_block(block_id, content), pa.table({})
                    ).to_batches()

        def process_cogroup(block: pa.Table, messages: pa.Table) -> pa.Table:
            return func(
                _deserialize_block(block["block"][0], block["content"][0]), messages
            )

        if not input_dfs:
            return self.blocks.mapInArrow(process_blocks, schema)
        grouped_inputs = union_all(input_dfs).groupBy("receiver")
        return (
            self.blocks.groupBy("block")
            .cogroup(grouped_inputs)
            .applyInArrow(process_cogroup, schema)
        )

    def per_document(
        self,
        func: Callable[[Block, pa.Table], dict],
        result_schema: StructType,
        *input_dfs: DataFrame,
    ) -> DataFrame:
        """Return the fields of the `row` extra, followed by the columns `func` computes per block."""

        def append_results(block: Block, messages: pa.Table) -> pa.Table:
            return pa.table({"row": block.extras.field("row"), **func(block, messages)})

        schema = StructType(
            [StructField("row", self.extras["row"].dataType), *result_schema]
        )
        return self.per_block(append_results, *input_dfs, schema=schema).select(
            "row.*", *result_schema.names
        )


def _split_byte_planes(values: np.ndarray) -> np.ndarray:
    used_bits = int(values.view(f"u{values.itemsize}").max(initial=1)).bit_length()
    value_bytes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    )
    return np.stack(
        [value_bytes[:, byte_index] for byte_index in range((used_bits + 7) // 8)]
    )


def _concat_or_empty(parts: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for offset, length in slices(batch["text"], target_bytes // 8 + 1):
            buffered.append(batch.slice(offset, length))
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _serialize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    content = zstandard.compress(sink.getvalue(), level=3)
    return pa.record_batch({"text_bytes": [batch["text"].nbytes], "content": [content]})


def _deserialize_block(block_id: pa.Scalar, content: pa.Scalar) -> Block:
    batch = pa.ipc.open_stream(
        zstandard.decompress(content.as_buffer())
    ).read_next_batch()
    return Block(block_id.as_py(), batch["text"], batch["extras"])

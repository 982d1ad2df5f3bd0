"""A versioned Parquet table written in named batches: stage, then publish with an atomic rename.

    root/_staging/<id>/        in-progress or abandoned writes; invisible to readers
    root/v00000000/<batch>/    published batches
    root/v00000001/<batch>/    a full replacement of the earlier version, plus later appends
    root/v00000002/_kept       the names of earlier batches that a compaction did not rewrite
    root/_versions/<batch>     the version that contains a batch, once a newer version exists

The batch name serves as the durable commit record, which makes reruns and replayed micro-batches
idempotent. Files from earlier runs are never deleted. A table requires a single writer and a file
system with atomic directory renames, such as HDFS or a hierarchical object store.
"""

from collections.abc import Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orderloom.session import create_local_df
from orderloom.sources.folders import Location, as_glob

MAX_BATCHES = 24
TARGET_FILE_BYTES = 128 << 20
BASE_BATCH = "_base"


class ParquetTable:
    """A table stored at `root`. With `base_paths`, it starts as a copy-on-write clone of them."""

    def __init__(self, root: Location, schema: str, base_paths: Sequence[str] = ()):
        self.root = root
        self.schema = schema
        self.base = base_paths
        self._seen_version: int | None = None
        self._own_files: dict[str, list[Location]] = {}

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def current_folder(self) -> Location:
        """Return the directory of the current version."""
        return self._version_folder(self._current_version())

    def paths(self, without: str | None = None) -> list[str]:
        """Return the paths of the published data, optionally excluding the batch `without`."""
        batch_paths = [
            batch_dir.path
            for batch_dir in self._batch_folders()
            if batch_dir.name != without
        ]
        return [*self.base, *batch_paths] if BASE_BATCH in self._kept() else batch_paths

    def read(self, without: str | None = None) -> DataFrame:
        """Read a snapshot of `paths`. Batches published later do not affect the DataFrame."""
        return self._read(self.paths(without), self.schema)

    def read_batches(
        self, batch_names: Sequence[str], extra_schema: str | None = None
    ) -> DataFrame:
        """Read the named batches, including any additional columns declared in `extra_schema`."""
        batch_dirs = filter(None, map(self.find, batch_names))
        schema = f"{self.schema}, {extra_schema}" if extra_schema else self.schema
        return self._read([batch_dir.path for batch_dir in batch_dirs], schema)

    def batches(self) -> list[str]:
        """Return the names of the batches in the current version."""
        return [batch_dir.name for batch_dir in self._batch_folders()]

    def file_count(self) -> int:
        """Return the number of data files that a reader opens."""
        return len(self.read().inputFiles())

    def find(self, batch_name: str) -> Location | None:
        """Return a batch's directory in any version, or None if it was never published."""
        batch_dir = self.current_folder() / _validate_batch_name(batch_name)
        pointer_file = self.root / "_versions" / batch_name
        if batch_dir.exists():
            return batch_dir
        return (
            self.root / pointer_file.read_text() / batch_name
            if pointer_file.exists()
            else None
        )

    def stage(self, df: DataFrame) -> Location:
        """Write rows to a staging directory that is invisible to readers."""
        staging_dir = self._new_staging_folder()
        df.write.parquet(staging_dir.path)
        return staging_dir

    def publish(self, staging_dir: Location, batch_name: str) -> None:
        """Commit staged rows to the table as a named batch."""
        staging_dir.move_to(self.current_folder() / _validate_batch_name(batch_name))

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append rows atomically, unless a batch with this name was already published."""
        if not self.find(batch_name):
            self.publish(self.stage(df), batch_name)

    def append_batches(self, df: DataFrame, batch_col: str) -> None:
        """Write rows in a single pass, then append one batch per value of `batch_col`."""
        staging_dir = self._new_staging_folder()
        df.write.partitionBy(batch_col).parquet(staging_dir.path)
        for partition in staging_dir.names():
            batch_name = partition.removeprefix(f"{batch_col}=")
            if not self.find(batch_name):
                file_names, batch_dir = (
                    staging_dir / partition
                ).names(), self.current_folder() / batch_name
                self.publish(staging_dir / partition, batch_name)
                self._own_files[batch_name] = [batch_dir / name for name in file_names]

    def replace(self, df: DataFrame, batch_name: str) -> None:
        """Overwrite the table, unless a batch with this name was already published."""
        if not self.find(batch_name):
            self._start_version(df, batch_name, kept=[])

    def compact(self, extra_schema: str | None = None) -> None:
        """Merge the smaller batches when there are over `MAX_BATCHES`, keeping any extra columns.

        A batch larger than all smaller ones combined is left as is, to limit write amplification.
        """
        batch_dirs = self._batch_folders()
        if len(batch_dirs) <= MAX_BATCHES:
            return
        sizes, names = zip(
            *sorted((batch_dir.size(), batch_dir.name) for batch_dir in batch_dirs)
        )
        merge_count = len(batch_dirs) // 2 + 1
        while merge_count < len(sizes) and sizes[merge_count] <= sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        retained_batches = [*names[merge_count:], *self._kept_base()]
        df = self.read_batches(names[:merge_count], extra_schema)
        self._start_version(df, f"merged-{uuid4().hex}", retained_batches)

    def merge_small_files(
        self, target_bytes: int = TARGET_FILE_BYTES
    ) -> list[Location]:
        """Compact batches averaging under half of `target_bytes` per file to about that file size.

        Readers switch to the new files through an atomic rename. Replaced files that this instance
        wrote in `append_batches` are then deleted. Returns the other replaced batches, whose data
        files are left for the table's owner to expire. The new files omit any extra columns.
        """
        if target_bytes <= 0:
            raise ValueError(f"files need a positive size, not {target_bytes}")
        batch_stats = {
            batch_dir: (len(batch_dir.names()), batch_dir.size())
            for batch_dir in self._batch_folders()
        }
        dirs_to_merge = [
            batch_dir
            for batch_dir, (n, size) in batch_stats.items()
            if size < n * target_bytes / 2
        ]
        num_output_files = max(
            ceil(
                sum(batch_stats[batch_dir][1] for batch_dir in dirs_to_merge)
                / target_bytes
            ),
            1,
        )
        if (
            sum(batch_stats[batch_dir][0] for batch_dir in dirs_to_merge)
            <= num_output_files
        ):
            return []
        df = self.read_batches([batch_dir.name for batch_dir in dirs_to_merge])
        has_enough_partitions = df.rdd.getNumPartitions() >= num_output_files
        df = (
            df.coalesce(num_output_files)
            if has_enough_partitions
            else df.repartition(num_output_files)
        )
        retained_batches = [
            batch_dir.name
            for batch_dir in batch_stats
            if batch_dir not in dirs_to_merge
        ]
        self._start_version(
            df, f"merged-{uuid4().hex}", [*retained_batches, *self._kept_base()]
        )
        dirs_to_expire = [
            batch_dir
            for batch_dir in dirs_to_merge
            if batch_dir.name not in self._own_files
        ]
        for batch_dir in dirs_to_merge:
            for file in self._own_files.pop(batch_dir.name, []):
                file.remove_file()
        return dirs_to_expire

    def gather(self) -> None:
        """Rewrite all rows into `current_folder` if a compaction left some in earlier versions."""
        if set(self._kept()) - {BASE_BATCH}:
            self.replace(self.read(), f"merged-{uuid4().hex}")

    def _start_version(
        self, df: DataFrame, batch_name: str, kept: Sequence[str]
    ) -> None:
        staging_dir = self._new_staging_folder()
        current_dir = self.current_folder().make()
        df.write.parquet((staging_dir / _validate_batch_name(batch_name)).path)
        (staging_dir / "_kept").write_text(" ".join(kept))
        for name in current_dir.names():
            (self.root / "_versions" / name).write_text(
                current_dir.name, overwrite=True
            )
        staging_dir.move_to(self._version_folder(self._current_version() + 1))

    def _kept(self) -> list[str]:
        version = self._current_version()
        manifest = self._version_folder(version) / "_kept"
        return (
            manifest.read_text().split()
            if manifest.exists()
            else [] if version else [BASE_BATCH]
        )

    def _kept_base(self) -> list[str]:
        return [BASE_BATCH] if BASE_BATCH in self._kept() else []

    def _batch_folders(self) -> list[Location]:
        current_dir = self.current_folder()
        retained_batches = (name for name in self._kept() if name != BASE_BATCH)
        return [
            *map(self.find, retained_batches),
            *(current_dir / name for name in current_dir.names()),
        ]

    def _current_version(self) -> int:
        """Return the latest version. Once one is cached, probe for newer ones without listing."""
        if self._seen_version is None:
            if not (latest_dir := self.root.last_match("v*")):
                return 0
            self._seen_version = int(latest_dir.name[1:])
        while self._version_folder(self._seen_version + 1).exists():
            self._seen_version += 1
        return self._seen_version

    def _version_folder(self, version: int) -> Location:
        return self.root / f"v{version:08d}"

    def _new_staging_folder(self) -> Location:
        return self.root / "_staging" / uuid4().hex

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        spark = self.root.spark
        if not paths:
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*map(as_glob, paths))


def _validate_batch_name(name: str) -> str:
    """Reject names that readers would treat as a hidden directory, a glob or a partition."""
    if not (name[:1].isalnum() and all(c.isalnum() or c in "-_." for c in name)):
        raise ValueError(
            f"a batch name needs letters, digits and inner '-', '_' or '.': {name!r}"
        )
    return name

"""The commands of `python -m orderloom`: load, report, archive, compact, import, run and list."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import get_jobs_by_name
from orderloom.plans.load import audit_frame, load_exports
from orderloom.plans.reports import build_standard_reports
from orderloom.plans.upkeep import archive_orders
from orderloom.session import session_builder
from orderloom.sources.csv_records import UnreadableExport
from orderloom.sources.dataset import Dataset
from orderloom.sources.parquet_table import TARGET_FILE_BYTES
from orderloom.sources.sql_store import SETTINGS_PREFIX, JdbcSettings, SqlStore
from orderloom.sources.store import ParquetStore, Store
from orderloom.tables import TABLES, Table

MAX_DISPLAY_ROWS = 100

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a load or an import failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    return options.command(options)


def _load(options: argparse.Namespace) -> int:
    if options.database and options.jdbc:
        raise SystemExit(
            "--database names a Parquet store in the catalog, so it needs --store"
        )
    paths = _resolve_csv_paths(options)
    store = _store(_get_spark_session(), options)
    audits = load_exports(
        store,
        paths,
        options.run_id,
        numbered=options.numbered,
        time_patterns=options.time_pattern,
        preview=options.preview,
    )
    if options.database:
        store.register(options.database)
    audit_frame(store, audits).show(truncate=False)
    return int(any(audit.failed for audit in audits))


def _report(options: argparse.Namespace) -> int:
    return _output_result(
        build_standard_reports(_store(_get_spark_session(), options)), options
    )


def _archive(options: argparse.Namespace) -> int:
    store, archive = (
        ParquetStore(_get_spark_session(), root) for root in (options.store, options.to)
    )
    for table, rows in archive_orders(store, archive, options.before).items():
        log.info("%s: %d rows moved", table.name, rows)
    if options.database:
        store.register(options.database)
    return 0


def _compact(options: argparse.Namespace) -> int:
    store = ParquetStore(_get_spark_session(), options.store)
    for table in map(store.table, TABLES):
        for folder in table.merge_small_files(options.file_bytes):
            log.info("the Parquet files in %s are replaced and can be expired", folder)
        log.info("%s: %d files", table.root.name, table.file_count())
    if options.database:
        store.register(options.database)
    return 0


def _import(options: argparse.Namespace) -> int:
    paths = _resolve_csv_paths(options)
    data = Dataset(_get_spark_session(), options.data_dir)
    try:
        for table, path in paths.items():
            data.import_csv(path, table, options.role, options.time_pattern)
    except UnreadableExport as error:
        log.error("%s", error)
        return 1
    return 0


def _run(options: argparse.Namespace) -> int:
    job = get_jobs_by_name().get(options.job)
    if job is None:
        raise SystemExit(
            f"there is no job {options.job!r}; `orderloom list` shows them all"
        )
    return _output_result(job(_get_spark_session(), options.data_dir), options)


def _list(options: argparse.Namespace) -> int:
    lines = (
        f"{name:29} {job.__doc__.splitlines()[0]}\n"
        for name, job in get_jobs_by_name().items()
    )
    sys.stdout.write("".join(lines))
    return 0


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _resolve_csv_paths(options: argparse.Namespace) -> dict[Table, str]:
    paths = {table: path for table in TABLES if (path := getattr(options, table.name))}
    if not paths:
        raise SystemExit("give at least one of --orders, --payments and --reviews")
    return paths


def _store(spark: SparkSession, options: argparse.Namespace) -> Store:
    if options.store:
        return ParquetStore(spark, options.store)
    settings = JdbcSettings.from_session(spark)
    if settings is None:
        raise SystemExit(f"--jdbc needs the Spark setting {SETTINGS_PREFIX}.url")
    return SqlStore(spark, settings)


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    files, target, output = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    for table in TABLES:
        files.add_argument(
            f"--{table.name}", metavar="CSV", help="a file, folder or glob"
        )
    files.add_argument(
        "--time-pattern",
        action="append",
        default=[],
        help="a layout besides ISO, as in 'dd/MM/yyyy[ HH:mm]'; may be repeated",
    )
    either = target.add_mutually_exclusive_group(required=True)
    either.add_argument("--store", metavar="DIR", help="the root of a Parquet store")
    either.add_argument(
        "--jdbc", action="store_true", help=f"the database in {SETTINGS_PREFIX}.*"
    )
    output.add_argument(
        "--output", metavar="DIR", help="write all rows to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(
        "orderloom", description="Load and analyse a shop's orders."
    )
    commands = parser.add_subparsers(required=True)

    def command(handler, summary: str, *shared: argparse.ArgumentParser):
        added = commands.add_parser(
            handler.__name__.lstrip("_"), help=summary, parents=shared
        )
        added.set_defaults(command=handler)
        return added

    load = command(
        _load, "append CSV exports to a store, each all or nothing", files, target
    )
    load.add_argument("--run-id", help="repeat the id of a stopped run to resume it")
    load.add_argument(
        "--database", help="register the Parquet store in the catalog by this name"
    )
    load.add_argument(
        "--numbered", action="store_true", help="the files have a row_pos column"
    )
    load.add_argument(
        "--no-preview",
        dest="preview",
        action="store_false",
        help="log no profile or first records",
    )
    command(_report, "give the five standard reports on a store", target, output)
    archive = command(
        _archive, "move old orders with their payments and reviews to an archive"
    )
    archive.add_argument(
        "--to", metavar="DIR", required=True, help="the root of the archive"
    )
    archive.add_argument(
        "--before", metavar="TIME", required=True, type=datetime.fromisoformat
    )
    compact = command(_compact, "merge the small files of a store's tables")
    compact.add_argument(
        "--file-bytes", metavar="N", type=int, default=TARGET_FILE_BYTES
    )
    for upkeep in (archive, compact):
        upkeep.add_argument(
            "--store", metavar="DIR", required=True, help="a Parquet store's root"
        )
        upkeep.add_argument(
            "--database", help="point this catalog database at the new files"
        )
    importing = command(
        _import, "add CSV files to a data folder, for the named jobs", files
    )
    importing.add_argument("role", choices=("export", "resent"))
    importing.add_argument("data_dir")
    run = command(_run, "run a named job on a data folder", output)
    run.add_argument("job")
    run.add_argument("data_dir")
    command(_list, "list the named jobs")
    return parser

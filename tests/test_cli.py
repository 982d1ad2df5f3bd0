"""End-to-end CLI tests, from loading CSV files to generating reports."""

import pytest

from orderloom.cli import main
from orderloom.jobs import get_jobs_by_name
from orderloom.session import settings
from orderloom.sources.sql_store import JdbcSettings
from tests.golden import write_export
from tests.helpers import to_multiset

pytestmark = pytest.mark.usefixtures("spark")


def make_file_options(export_dir, *replacement):
    return [
        f"--{table.name}={path}"
        for table, path in write_export(export_dir, *replacement).items()
    ]


def test_load_report_import_and_run(spark, tmp_path, capsys):
    file_options = make_file_options(tmp_path)
    store_path = str(tmp_path / "store")
    assert (
        main(["load", *file_options, "--store", store_path, "--database", "cli_test"])
        == 0
    )
    assert spark.table("cli_test.payments").count() == 7
    assert main(["report", "--store", store_path]) == 0
    assert "2.8333" in capsys.readouterr().out
    assert main(["load", file_options[0], "--store", store_path, "--no-preview"]) == 1
    assert "stored_key(order_id) -> 5" in capsys.readouterr().out

    assert main(["import", "resent", store_path, *file_options]) == 0
    assert (
        main(
            ["run", "check_foreign_key", store_path, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out")).filter("order_id = 'o9'")
    ) == to_multiset([("payments", "o9", 1, 10, False), ("reviews", "o9", 1, 4, False)])


def test_load_into_configured_jdbc_table(spark, tmp_path):
    url = JdbcSettings.embedded(spark).url
    jdbc_conf = {
        "spark.orderloom.jdbc.url": url,
        "spark.orderloom.jdbc.table.orders": "shop_orders",
    }
    with settings(spark, jdbc_conf):
        arguments = [
            "load",
            make_file_options(tmp_path)[0],
            "--jdbc",
            "--no-preview",
            "--run-id",
            "a",
        ]
        assert [main(arguments), main(arguments)] == [0, 0]
    assert spark.read.jdbc(url, "shop_orders").count() == 5


def test_import_fails_on_record_with_extra_fields(tmp_path):
    file_options = make_file_options(tmp_path, "55.10", "55,10")
    assert main(["import", "export", str(tmp_path / "data"), file_options[1]]) == 1
    assert not (tmp_path / "data").exists()


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["load", "--store", "anywhere"], "at least one"),
        (["report", "--jdbc"], "jdbc.url"),
        (["run", "nothing", "anywhere"], "no job"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments)


def test_list_prints_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_jobs_by_name())
    assert all(line.endswith(".") for line in lines)

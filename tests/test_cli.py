from pathlib import Path

import pytest

from linebook.cli import COMMANDS, main
from linebook.sources.jdbc import Database
from linebook.sources.table import read_table
from tests.support.frames import assert_rows_equal, write_parquet_file, collect_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, replacing `@` with a temporary directory, and return its stdout."""

    def run_command(command_line: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"linebook {name}" in capsys.readouterr().out


def test_people_import_and_export_via_text_and_jdbc(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "people.txt").write_text(
        "1001;ann;30;170\n1002;bea;31;171\n1003;cy;30;172\n"
    )
    run("import-text @/in @/people --separator ;")
    run("stream-text @/in @/streamed --separator ;")
    assert_rows_equal(
        read_table(spark, tmp_path / "streamed"),
        collect_tuples(read_table(spark, tmp_path / "people")),
    )
    assert "bea" in run("get @/people 1002 --columns name")

    run("put @/streamed 1002 age=32,weight=60")
    assert_rows_equal(
        read_table(spark, tmp_path / "streamed").filter("weight > ''"),
        [("1002", "bea", "32", "171", "60")],
    )

    run("copy @/people @/copy --stop 1003")
    run("scan @/copy --prefix 10 --columns age --output @/scanned")
    assert_rows_equal(
        read_table(spark, tmp_path / "scanned"), [(0, "1001", "30"), (1, "1002", "31")]
    )
    run("export-text @/copy @/out --where age=30")
    assert_rows_equal(spark.read.text(str(tmp_path / "out")), [("ann,30,170",)])

    database = Database.embedded(spark)
    run(f"export-database @/copy {database.url} from_the_command_line --start 1002")
    assert_rows_equal(database.read("from_the_command_line"), [("1002", "bea", "31")])
    run(f"import-database {database.url} from_the_command_line @/fetched")
    assert_rows_equal(read_table(spark, tmp_path / "fetched"), [("1002", "bea", "31")])


def test_generated_calls_round_trip_through_flat_and_packed_tables(
    spark, run, tmp_path
):
    run("generate 10 20 20171214 --output @/feed")
    records = read_table(spark, tmp_path / "feed").collect()
    pnum = records[0].pnum
    calls = [call for call in sorted(records) if call.pnum == pnum]

    run("load-calls @/feed @/flat +08:00")
    run(
        f"scan-calls @/flat {pnum} 20171213 20171215 +08:00 --call-type 1 --output @/outgoing"
    )
    expected_dates = sorted(
        (call.date for call in calls if call.type == "1"), reverse=True
    )
    assert_rows_equal(
        read_table(spark, tmp_path / "outgoing").select("position", "date"),
        enumerate(expected_dates),
    )

    run("load-packed @/feed @/packed +08:00")
    run(f"read-day @/packed {pnum} 20171214 Asia/Shanghai --output @/day")
    assert_rows_equal(
        read_table(spark, tmp_path / "day").select("position", "date"),
        enumerate(call.date for call in calls),
    )

    assert calls[0].date in run(f"scan-days @/packed {pnum} 20171214 20171215 +08:00")
    assert (
        Path(run("export-statements @/flat @/statements").strip()) / "month=201712"
    ).is_dir()

    run("stream-calls calls @/feed @/streamed +08:00")
    assert_rows_equal(
        read_table(spark, tmp_path / "streamed"),
        collect_tuples(read_table(spark, tmp_path / "flat")),
    )


def test_batch_and_streaming_upserts_produce_same_table(spark, run, tmp_path):
    puts = [(2, "k", "bea", None), (1, "k", "ann", "30")]
    write_parquet_file(
        tmp_path / "puts" / "0.parquet",
        puts,
        "seq bigint, rowkey string, name string, age string",
    )
    run("upsert @/puts @/bulk --columns name,age")
    run("stream-puts @/puts @/streamed --columns name,age")
    for table in ("bulk", "streamed"):
        assert_rows_equal(read_table(spark, tmp_path / table), [("k", "bea", "30")])

    run("put @/bulk k age=31")
    assert len(run("compact @/bulk").splitlines()) == 2
    assert "|k     |bea |31 |" in run("scan @/bulk")


@pytest.mark.parametrize(
    "families", ["cf1:name,age/cf2:note", "cf1/cf2 --free-qualifiers"]
)
def test_named_table_supports_puts_and_reads_by_column_family(run, families):
    run(f"create-table phone {families}")
    run("put phone 123 name=ann,age=30")
    run("put phone 123 line=186 --family cf2")
    cf1_output = run("get phone 123 --family cf1")
    cf2_output = run("scan phone --family cf2")
    assert (
        "ann" in cf1_output,
        "186" in cf1_output,
        "ann" in cf2_output,
        "186" in cf2_output,
    ) == (True, False, False, True)
    run("drop-table phone")
    with pytest.raises(FileNotFoundError, match="no table is named phone"):
        run("put phone 123 name=bea")


def test_queries_are_run_by_name(run, awkward_dir):
    assert "get_person_row: The name and age" in run("list-queries")
    assert "123123" in run(f"query get_person_row {awkward_dir}")
    with pytest.raises(SystemExit, match="scan_outgoing_calls"):
        run(f"query no_such_query {awkward_dir}")

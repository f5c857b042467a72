from linebook.llm import queries
from linebook.llm.__main__ import main
from tests.support.frames import assert_rows_equal, collect_tuples


def test_command_writes_query_result(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    output = str(tmp_path / "findings")
    main(["license-findings", data_dir, output])
    assert_rows_equal(
        spark.read.parquet(output),
        collect_tuples(queries.license_findings(spark, data_dir)),
    )

import itertools

import pyarrow.parquet as pq
import pytest
from linebook.sources.jdbc import SETTINGS_PREFIX, Database
from tests.support.frames import write_parquet_file, settings, collect_tuples

PERSON_SCHEMA = "rowkey string, name string, age string, height string"
PEOPLE = [("1", "ann", None, "170"), ("2", "", "31", None), ("3", None, None, None)]
MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxRecordsPerFile": "200",
}


@pytest.fixture
def source(spark, tmp_path):
    return write_parquet_file(tmp_path / "people.parquet", PEOPLE, PERSON_SCHEMA)


@pytest.fixture
def text_folder(tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"1,bea,30,170\r\nbroken\r\n2,cy,,160")
    (folder / "b.txt").write_bytes(b"1,ann,31,171\n")
    return folder


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def test_credentials_load_from_session_and_repr_hides_password(spark):
    # The URL and password are dummy test values.
    jdbc_options = {
        "url": "jdbc:example://nowhere",
        "user": "tester",
        "password": "not-a-real-password",
    }
    assert Database.from_session(spark) is None
    with settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in jdbc_options.items()}
    ):
        database = Database.from_session(spark)
    assert {"url": database.url, **database.options} == jdbc_options
    assert jdbc_options["password"] not in repr(database)

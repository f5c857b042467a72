"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from linebook.workspace import is_local_mode

# Session settings under this prefix are JDBC options: `spark.linebook.jdbc.url`, `.user`, `.password`, ...
SETTINGS_PREFIX = "spark.linebook.jdbc."

# `numPartitions` also caps the number of concurrent connections per job.
_WRITE_OPTIONS = {"batchsize": "10000", "numPartitions": "16"}

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and Spark JDBC options such as `user` and `password`. The URL and options are omitted from `repr`."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in the session, or None if no URL is set."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options.pop("url"), options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession, **options: str) -> "Database":
        """Return an in-memory Derby database for testing. Requires local mode because other JVMs cannot access it."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, "jdbc:derby:memory:linebook;create=true", options)

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows directly, creating the table if needed.

        Each task runs in its own transaction. A failed job leaves behind the rows of its completed tasks, and a task
        whose executor is lost just after committing inserts duplicates when retried.
        """
        df.write.jdbc(
            self.url,
            table,
            mode="append",
            properties=_WRITE_OPTIONS | dict(self.options),
        )

    def append_atomically(self, df: DataFrame, table: str) -> None:
        """Atomically insert every row exactly once. Requires permission to create tables.

        Tasks write to a staging table unique to this run, which is then copied to the target in one transaction.
        If the row count shows that a task ran more than once, the transaction is rolled back and the load is retried.
        """
        expected_rows = df.count()
        columns = ", ".join(map(self._quoted, df.columns))
        schema_name, dot, _ = table.rpartition(".")
        self.append(df.limit(0), table)
        for _ in range(_STAGING_ATTEMPTS):
            staging_table = f"{schema_name}{dot}staging_{uuid.uuid4().hex[:16]}"
            self.append(df.limit(0), staging_table)
            try:
                self.append(df, staging_table)
                if self._execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                    expected_rows,
                ):
                    return
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"could not stage exactly {expected_rows} rows for {table}; nothing was inserted"
        )

    def read(self, table: str) -> DataFrame:
        """Read a small table over a single connection."""
        return self.spark.read.jdbc(self.url, table, properties=dict(self.options))

    def read_in_ranges(
        self, table: str, column: str, bounds: Sequence[str]
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on a string column at `bounds`, with one task per range.

        The column is compared directly so that the predicates can use an index. Only CLOB columns need a cast.
        """
        # Skip bounds that may need escaping, which varies by database. Omitting a bound only widens one range.
        safe_bounds = [
            bound
            for bound in dict.fromkeys(bounds)
            if bound.isascii() and bound.replace("_", "").isalnum()
        ]
        quoted_column = self._quoted(column)
        expr = (
            f"CAST({quoted_column} AS CHAR(64))"
            if self._is_large_object(table, quoted_column)
            else quoted_column
        )
        # Each range excludes all earlier ones, so every row matches exactly one regardless of the database collation.
        lower_conditions = [f"{expr} >= '{bound}'" for bound in safe_bounds]
        ranges = [
            [*lower_conditions[:index], f"{expr} < '{bound}'"]
            for index, bound in enumerate(safe_bounds)
        ]
        predicates = [
            " AND ".join(conditions) or "1 = 1"
            for conditions in [*ranges, lower_conditions]
        ]
        predicates[0] += f" OR {quoted_column} IS NULL"
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.options)
        )

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _is_large_object(self, table: str, quoted_column: str) -> bool:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT {quoted_column} FROM {table} WHERE 1 = 0"
            )
            return "CLOB" in result_set.getMetaData().getColumnTypeName(1).upper()

    def _connection(self) -> closing:
        properties = self.spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _execute(self, statement: str, expected_rows: int | None = None) -> bool:
        """Execute a statement and return whether it committed. Roll back on an unexpected affected row count."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                affected_rows = connection.createStatement().executeLargeUpdate(
                    statement
                )
                if should_commit := expected_rows in (None, affected_rows):
                    connection.commit()
            finally:
                connection.rollback()
        return should_commit

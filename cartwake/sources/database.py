"""Serving tables in a relational database, accessed over JDBC.

Spark's JDBC writer can only insert, and task retries create duplicates. Executors therefore load a
staging table in parallel, which is deduplicated and merged into the target table in transactions.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, fields, replace
from hashlib import sha256
from itertools import pairwise
from threading import Lock
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cartwake.functions.clock import HOUR, epoch_hour, epoch_micros, duration_micros
from cartwake.schemas import DOUBLE, TIMESTAMP, TEXT, TOTAL_MONEY, TableSpec
from cartwake.session import runs_in_one_process
from cartwake.sources.periods import ALL_TIME, HOURS_PER_DAY, Period


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL syntax and capabilities.

    `types` overrides the type names that differ from Spark's. `minute_of` is a SQL template that
    truncates a timestamp to the minute, and `sortable` is one that casts text to a sortable type.
    """

    jdbc_class: str
    types: Mapping[DataType, str]
    minute_of: str
    sortable: str = "{}"
    compares_text: bool = True
    stores_nul: bool = True


_DIALECTS = {
    "postgresql": Dialect(
        "org.postgresql.Driver",
        {TEXT: "TEXT", TIMESTAMP: "TIMESTAMPTZ", DOUBLE: "DOUBLE PRECISION"},
        "date_trunc('minute', {})",
        stores_nul=False,
    ),
    "derby": Dialect(
        "org.apache.derby.jdbc.EmbeddedDriver",
        {TEXT: "CLOB", TOTAL_MONEY: "DECIMAL(31, 2)"},
        "TIMESTAMP(SUBSTR(CAST({} AS VARCHAR(29)), 1, 16) || ':00')",
        sortable="CAST({} AS VARCHAR(32672))",
        compares_text=False,
    ),
}
# SQLSTATE codes for "object already exists" in PostgreSQL and Derby.
_ALREADY_EXISTS_SQLSTATES = ("42P06", "42P07", "23505", "X0Y32", "X0Y68")

# The primary key is a digest of the key columns. The raw values can exceed the index entry size
# limit, and some databases ignore trailing spaces in string comparisons.
_ROW_KEY = "row_key"
_ROW_DIGEST = "row_digest"
# Epoch hours are independent of the connection's time zone.
_ROW_HOUR = "row_hour"
_DIGEST_LENGTH = 32
_DIGEST_TYPE = f"VARCHAR({_DIGEST_LENGTH}) NOT NULL"

_ALWAYS, _NEVER = "1 = 1", "1 = 0"
# Streams start concurrently and would otherwise race to create the same schema.
_DDL_LOCK = Lock()


@dataclass(frozen=True)
class Database:
    """A JDBC URL, credentials and the `schema` that contains the tables.

    `connections` is the number of tasks that access a table concurrently.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    schema: str = "curated"
    connections: int = 8

    def __post_init__(self) -> None:
        if not self.url.startswith(tuple(f"jdbc:{name}:" for name in _DIALECTS)):
            raise ValueError(
                f"expected a JDBC address for one of: {', '.join(_DIALECTS)}"
            )
        if not re.fullmatch(r"[A-Za-z]\w*", self.schema) or self.connections < 1:
            raise ValueError(
                "expected a plain name for the schema, and at least one connection"
            )

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """The database that the settings `spark.cartwake.database.<field>` describe.

        Without a `url` it is an embedded one.
        """
        settings = {
            option.name: int(value) if option.type is int else value
            for option in fields(cls)
            if (value := spark.conf.get(f"spark.cartwake.database.{option.name}", None))
        }
        return (
            cls(**settings)
            if "url" in settings
            else replace(cls.embedded(spark), **settings)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Return a new in-memory Derby database, visible only within the driver JVM."""
        if not runs_in_one_process(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; name a shared one"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:serving_{uuid4().hex};create=true")

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect for the JDBC URL."""
        return _DIALECTS[self.url.split(":")[1]]

    @property
    def properties(self) -> dict[str, str]:
        """JDBC connection properties. Java cannot resolve a `--packages` driver by URL alone."""
        options = {
            "driver": self.dialect.jdbc_class,
            "user": self.user,
            "password": self.password,
        }
        return {name: value for name, value in options.items() if value is not None}

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._transaction(spark) as connection, closing(
            connection.createStatement()
        ) as stmt:
            for sql in statements:
                stmt.executeUpdate(sql)

    def ensure(self, spark: SparkSession, *statements: str) -> None:
        """Execute DDL in a single transaction, rolling back silently if an object exists."""
        try:
            self.execute(spark, *statements)
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _ALREADY_EXISTS_SQLSTATES:
                raise

    def numbers(self, spark: SparkSession, query: str) -> list[int]:
        """Run a query and return its first column as integers. Intended for small results."""
        with self._transaction(spark) as connection, closing(
            connection.createStatement()
        ) as stmt:
            result_set = stmt.executeQuery(query)
            return [result_set.getLong(1) for _ in iter(result_set.next, False)]

    def scan(
        self, spark: SparkSession, name: str, parts: list[str] | None = None
    ) -> DataFrame:
        """Read a table or view in the schema, with one JDBC partition per predicate in `parts`."""
        pushdown = str(self.dialect.compares_text)
        options = {
            **self.properties,
            "fetchsize": "10000",
            "pushDownPredicate": pushdown,
        }
        return spark.read.jdbc(
            self.url, f"{self.schema}.{name}", predicates=parts, properties=options
        )

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(self.properties)
        jdbc_driver = getattr(spark._jvm, self.dialect.jdbc_class)()
        with closing(jdbc_driver.connect(self.url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@dataclass(frozen=True)
class DatabaseTable:
    """A keyed database table with the same write interface as the lake tables.

    Writes are inherently idempotent, so the batch name is unused.
    """

    database: Database
    spec: TableSpec

    @property
    def name(self) -> str:
        """The schema-qualified table name."""
        return f"{self.database.schema}.{self.spec.name}"

    def create(self, spark: SparkSession) -> None:
        """Create the schema and the table, with time and lookup indexes, if they do not exist."""
        indexed = (
            self.spec.time_column,
            _ROW_HOUR,
            *map(_digest_column_name, self.spec.lookups),
        )
        with _DDL_LOCK:
            self.database.ensure(spark, f"CREATE SCHEMA {self.database.schema}")
            self.database.ensure(
                spark,
                f'CREATE TABLE {self.name} ({self._definitions()}, PRIMARY KEY ("{_ROW_KEY}"))',
                *(
                    f'CREATE INDEX {self.spec.name}_by_{c} ON {self.name} ("{c}")'
                    for c in indexed
                ),
            )

    def create_minute_view(
        self, spark: SparkSession, view: str, column: str, count: str
    ) -> None:
        """Create a view of row counts, aliased as `count`, by `minute` and lookup `column`."""
        dialect = self.database.dialect
        minute_sql = dialect.minute_of.format(f'"{self.spec.time_column}"')
        label_sql = dialect.sortable.format(f'"{column}"')
        self.database.ensure(
            spark,
            f'CREATE VIEW {self.database.schema}.{view} ("minute", "{column}", "{count}") AS'
            " SELECT opening, MIN(label), CAST(COUNT(*) AS BIGINT) FROM"
            f' (SELECT {minute_sql} AS opening, {label_sql} AS label, "{_digest_column_name(column)}" AS digest'
            f" FROM {self.name}) t GROUP BY opening, digest ORDER BY opening DESC",
        )

    def read(self, spark: SparkSession, period: Period = ALL_TIME) -> DataFrame:
        """Read the rows in `period` over parallel connections."""
        df = self.spec.conform(self._scan(spark, _period_predicate(period)))
        return period.select(df, self.spec.time_column)

    def find(self, spark: SparkSession, column: str, text: str) -> DataFrame:
        """Return the rows whose lookup `column` exactly matches `text`."""
        digest = sha256(text.encode()).hexdigest()[:_DIGEST_LENGTH]
        return self.spec.conform(
            self._scan(spark, f"\"{_digest_column_name(column)}\" = '{digest}'")
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read candidate key matches for `df`: the existing rows in the same hours."""
        return self.read(df.sparkSession, Period.around(df, self.spec.time_column))

    def insert_new(self, df: DataFrame, batch: str) -> None:
        """Deduplicate `df` by key and insert the rows whose keys are not yet in the table."""
        with self._staged(self._digested(df)) as stage:
            self.database.execute(
                df.sparkSession, _build_delete_sql(stage, self.name), self._move(stage)
            )

    def upsert(self, df: DataFrame, batch: str) -> None:
        """Deduplicate `df` by key and insert it, replacing existing rows with matching keys."""
        with self._staged(self._digested(df)) as stage:
            self.database.execute(
                df.sparkSession, _build_delete_sql(self.name, stage), self._move(stage)
            )

    def replace_period(self, period: Period, df: DataFrame, batch: str) -> None:
        """Overwrite all rows in an hour-aligned period with `df`."""
        with self._staged(self._digested(df)) as stage:
            delete_sql = f"DELETE FROM {self.name} WHERE {_period_predicate(period)}"
            self.database.execute(df.sparkSession, delete_sql, self._move(stage))

    def load(self, df: DataFrame) -> None:
        """Bulk upsert `df`, writing only new or changed rows.

        Only the dates present in `df` are compared, and each is merged in its own transaction.
        """
        spark = df.sparkSession
        period = Period.dates_in(df, self.spec.time_column)
        existing_df = self._scan(spark, _period_predicate(period)).select(_ROW_DIGEST)
        # JDBC tables have no size statistics, so Spark only broadcasts one once it is measured.
        with self._staged(
            self._digested(df).join(existing_df, _ROW_DIGEST, "left_anti")
        ) as stage:
            for day_start_hour in sorted(period.hours)[::HOURS_PER_DAY]:
                day_predicate = _date_predicate(day_start_hour)
                delete_statements = self._evictions(spark, stage, day_predicate)
                self.database.execute(
                    spark, *delete_statements, self._move(stage, day_predicate)
                )

    def _evictions(self, spark: SparkSession, stage: str, day: str) -> list[str]:
        """Build DELETE statements for a day's staged keys, one per affected date in the target.

        Without a date predicate, Derby would run a full table scan for every day.
        """
        hours = self.database.numbers(
            spark,
            f'SELECT DISTINCT COALESCE(t."{_ROW_HOUR}", s."{_ROW_HOUR}") FROM {stage} s'
            f' LEFT JOIN {self.name} t ON t."{_ROW_KEY}" = s."{_ROW_KEY}" WHERE s.{day}',
        )
        date_predicates = sorted(set(map(_date_predicate, hours)))
        return [
            f"{_build_delete_sql(self.name, stage, day)} AND {p}"
            for p in date_predicates
        ]

    def _move(self, stage: str, condition: str = _ALWAYS) -> str:
        """Build the INSERT statement that copies staged rows into the target table."""
        columns = ", ".join(f'"{name}"' for name in self._columns())
        select_sql = f"SELECT {columns} FROM {stage} WHERE {condition}"
        return f"INSERT INTO {self.name} ({columns}) {select_sql}"

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new staging table, yield its name and drop it on exit.

        Rows are deduplicated by key, which also removes duplicates from task retries.
        """
        spark = df.sparkSession
        database = self.database
        name = f"stage_{uuid4().hex}"
        stage = f"{database.schema}.{name}"
        key = f'"{_ROW_KEY}"'
        self.create(spark)
        database.execute(
            spark, f"CREATE TABLE {stage} ({self._definitions()}, arrival CHAR(36))"
        )
        try:
            # Without a shuffle here, the few write tasks would also do all the upstream work.
            repartitioned_df = self._storable(df).repartition(
                database.connections, _ROW_KEY
            )
            # Unlike Spark's built-in uuid(), this produces new values when a task is retried.
            arrival_id = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
            writer = repartitioned_df.withColumn("arrival", arrival_id).write
            writer.jdbc(database.url, stage, "append", database.properties)
            database.execute(
                spark,
                f"CREATE INDEX {name}_arrival ON {stage} ({key}, arrival)",
                f"DELETE FROM {stage} s WHERE EXISTS"
                f" (SELECT 1 FROM {stage} o WHERE o.{key} = s.{key} AND o.arrival < s.arrival)",
                # Without a unique index, Derby may scan a day's staged rows for each target row.
                f"CREATE UNIQUE INDEX {name}_key ON {stage} ({key})",
                f'CREATE INDEX {name}_hour ON {stage} ("{_ROW_HOUR}", {key})',
            )
            yield stage
        finally:
            database.execute(spark, f"DROP TABLE {stage}")

    def _storable(self, df: DataFrame) -> DataFrame:
        """Replace NUL characters if unsupported, so one event cannot permanently block a job."""
        if self.database.dialect.stores_nul:
            return df
        string_columns = (
            name for name, dtype in self.spec.columns.items() if dtype == TEXT
        )
        return df.withColumns(
            {name: F.translate(name, "\0", "\ufffd") for name in string_columns}
        )

    def _scan(self, spark: SparkSession, condition: str) -> DataFrame:
        """Read the table in key digest ranges, which stay balanced regardless of data skew."""
        self.create(spark)
        num_partitions = self.database.connections
        bounds = [
            f"{i * 0x10000 // num_partitions:04x}" for i in range(num_partitions)
        ] + ["g"]
        predicates = [
            f"{condition} AND \"{_ROW_KEY}\" >= '{low}' AND \"{_ROW_KEY}\" < '{high}'"
            for low, high in pairwise(bounds)
        ]
        return self.database.scan(spark, self.spec.name, predicates)

    def _digested(self, df: DataFrame) -> DataFrame:
        def digest(content: Column | str) -> Column:
            return F.coalesce(
                F.substring(F.sha2(content, 256), 1, _DIGEST_LENGTH), F.lit("")
            )

        def serialize_columns(names: Sequence[str]) -> Column:
            columns = (
                (
                    F.unix_micros(name).alias(name)
                    if self.spec.columns[name] == TIMESTAMP
                    else name
                )
                for name in names
            )
            return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})

        return self.spec.conform(df).withColumns(
            {
                _ROW_KEY: digest(serialize_columns(self.spec.key)),
                _ROW_DIGEST: digest(serialize_columns(list(self.spec.columns))),
                _ROW_HOUR: epoch_hour(self.spec.time_column),
                **{
                    _digest_column_name(name): digest(name)
                    for name in self.spec.lookups
                },
            }
        )

    def _columns(self) -> dict[str, str]:
        type_overrides = self.database.dialect.types
        columns = {}
        for name, dtype in self.spec.columns.items():
            constraint = "" if name in self.spec.optional else " NOT NULL"
            columns[name] = type_overrides.get(dtype, dtype.simpleString()) + constraint
        digests = (_ROW_KEY, _ROW_DIGEST, *map(_digest_column_name, self.spec.lookups))
        return (
            columns
            | dict.fromkeys(digests, _DIGEST_TYPE)
            | {_ROW_HOUR: "BIGINT NOT NULL"}
        )

    def _definitions(self) -> str:
        return ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in self._columns().items()
        )


def _digest_column_name(column: str) -> str:
    return f"{column}_digest"


def _build_delete_sql(target: str, source: str, condition: str = _ALWAYS) -> str:
    """Build a DELETE for `target` rows whose keys match `source` rows satisfying `condition`."""
    key = f'"{_ROW_KEY}"'
    return f"DELETE FROM {target} WHERE {key} IN (SELECT {key} FROM {source} WHERE {condition})"


def _hour_range_predicate(first: int, last: int) -> str:
    return f'"{_ROW_HOUR}" BETWEEN {first} AND {last}'


def _date_predicate(hour: int) -> str:
    day_start_hour = hour - hour % HOURS_PER_DAY
    return _hour_range_predicate(day_start_hour, day_start_hour + HOURS_PER_DAY - 1)


def _period_predicate(period: Period) -> str:
    """Build a SQL predicate matching rows in any hour that overlaps `period`."""
    conditions = [_ALWAYS]
    for bound, op in ((period.start, ">="), (period.end, "<=")):
        if bound is not None:
            conditions.append(
                f'"{_ROW_HOUR}" {op} {epoch_micros(bound) // duration_micros(HOUR)}'
            )
    if (hours := period.hours) is not None:
        starts, ends = (
            sorted(h for h in hours if h + offset not in hours) for offset in (-1, 1)
        )
        conditions.append(
            f"({' OR '.join(map(_hour_range_predicate, starts, ends)) or _NEVER})"
        )
    return " AND ".join(conditions)

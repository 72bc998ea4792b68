"""Parallel JDBC reads and writes for SQL database tables.

Timestamps are transferred as strings, because JDBC converts them using the JVM's time zone.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardflow.scope import FULL_SCOPE, Scope
from wardflow.sources.files import unique_path
from wardflow.sources.scratch import checkpoint_to_storage, get_shared_folder
from wardflow.sources.spec import LOAD_TIME, PERIOD_ROW_COUNT, TableSpec

_UPLOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class _Dialect:
    """Database-specific type names and SQL templates, where ``{0}`` is a column or value."""

    quote: str = '"'
    time_type: str = "TIMESTAMP"
    text_type: str = "TEXT"
    exact_text: str = "{0}"
    time_from_text: str = "CAST({0} AS TIMESTAMP)"
    time_as_text: str = "CAST({0} AS CHAR(29))"
    load_time: str = "CURRENT_TIMESTAMP"

    @property
    def compares_text_exactly(self) -> bool:
        """Whether string comparison is case- and padding-sensitive by default, making predicate pushdown safe."""
        return self.exact_text == "{0}"


# SQL dialects of the supported databases, keyed by JDBC sub-protocol.
_DIALECTS = {
    "postgresql": _Dialect(load_time="(CURRENT_TIMESTAMP AT TIME ZONE 'UTC')"),
    "mysql": _Dialect(
        quote="`",
        time_type="DATETIME(6)",
        text_type="LONGTEXT",
        exact_text="CAST({0} AS BINARY)",
        time_from_text="CAST({0} AS DATETIME(6))",
        load_time="(UTC_TIMESTAMP(6))",
    ),
    # Derby's string/timestamp casts depend on the JVM's time zone and calendar; its functions do not.
    "derby": _Dialect(
        text_type="CLOB",
        exact_text="CAST({0} AS VARCHAR(3999)) || '.'",
        time_from_text="TIMESTAMP({0})",
        time_as_text="SUBSTR(CHAR({0}), 1, 8) || TRIM(CHAR(DAY({0}))) || ' ' || TRIM(CHAR(HOUR({0})))"
        " || ':' || TRIM(CHAR(MINUTE({0}))) || SUBSTR(CHAR({0}), 17)",
    ),
}


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are JDBC options such as the user and password.

    ``schema`` is the default for unqualified table names, and ``connections`` limits the number of tasks
    that read or write one table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str | None = None
    connections: int = 8

    def query(self, spark: SparkSession, sql: str, schema_ddl: str) -> DataFrame:
        """Run ``sql`` in the database and apply ``schema_ddl`` to the result columns by position."""
        return _cast_to_schema(
            self.reader(spark).option("query", sql).load(),
            StructType.fromDDL(schema_ddl),
        )

    def qualified(self, table: str) -> str:
        """Return the validated table name, adding the default schema if the name is unqualified."""
        name = f"{self.schema}.{table}" if self.schema and "." not in table else table
        if not re.fullmatch(r"\w+(\.\w+)?", name):
            raise ValueError(f"Not a plain table name: {name!r}")
        return name

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **{"url": self.url, "fetchsize": 10_000, **self.properties}
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database in the driver JVM, for running the database jobs locally."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "Executors in other processes cannot see an embedded database; pass a Database"
        )
    folder = unique_path(urlparse(get_shared_folder(spark)).path, "database")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{folder}.log")
    return Database(
        f"jdbc:derby:{folder};create=true", schema="hospital", connections=4
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    renamed = df.toDF(*schema.names)
    return renamed.select(
        *(F.col(column.name).cast(column.dataType) for column in schema)
    )


def _is_timestamp_ntz(column: StructField) -> bool:
    return isinstance(column.dataType, TimestampNTZType)


class DatabaseTable:
    """A database table described by ``spec``. ``spec.name`` may be schema-qualified."""

    def __init__(self, spark: SparkSession, database: Database, spec: TableSpec):
        self.spark = spark
        self.database = database
        self.spec = spec
        self.name = database.qualified(spec.name)
        self._dialect = _DIALECTS.get(database.url.split(":")[1], _Dialect())

    def exists(self) -> bool:
        """Check the database metadata for this table. A failed lookup raises instead of returning False."""
        schema, _, name = self.name.rpartition(".")
        with self.database.transaction(self.spark) as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            schema = (
                schema or connection.getSchema() or connection.getCatalog()
            ).lower()
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            tables = metadata.getTables(None, None, name, None)
            while tables.next():
                # MySQL reports schemas as catalogs.
                table_schema = tables.getString("TABLE_SCHEM") or tables.getString(
                    "TABLE_CAT"
                )
                if (table_schema.lower(), tables.getString("TABLE_NAME")) == (
                    schema,
                    name,
                ):
                    return True
        return False

    def create_if_absent(self) -> "DatabaseTable":
        if not self.exists():
            columns = ", ".join(self._definition(column) for column in self.spec.schema)
            self._execute(f"CREATE TABLE {self.name} ({columns})")
        return self

    def count(self) -> int:
        return self._count(self.name)

    def read(self, scope: Scope = FULL_SCOPE, *time_cols: str) -> DataFrame:
        """Read the rows within ``scope`` in parallel, partitioned on the table's first bigint column.

        A row matches if any of ``time_cols`` (by default, the table's period column) falls in the period.
        """
        columns = ", ".join(
            (
                f"{self._dialect.time_as_text.format(name)} AS {name}"
                if _is_timestamp_ntz(column)
                else name
            )
            for name, column in self._quoted_columns()
        )
        filtered_table = f"{self.name} WHERE {self._condition(scope, *time_cols)}"
        reader = self.database.reader(self.spark).options(
            dbtable=f"(SELECT {columns} FROM {filtered_table}) extracted",
            pushDownPredicate=self._dialect.compares_text_exactly,
        )
        split_col = next(
            (
                column.name
                for column in self.spec.schema
                if isinstance(column.dataType, LongType)
            ),
            None,
        )
        if split_col:
            quoted_col = self._quoted(split_col)
            lower, upper = self._numbers(
                f"SELECT min({quoted_col}), max({quoted_col}) FROM {filtered_table}"
            )
            num_partitions = self.database.connections
            reader.options(
                partitionColumn=split_col,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=num_partitions,
            )
        return _cast_to_schema(reader.load(), self.spec.schema)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` atomically, writing each row exactly once, and return the row count."""
        return self._load(self.spec.conform(df))

    def replace(self, df: DataFrame, scope: Scope = FULL_SCOPE) -> None:
        """Overwrite the rows within ``scope`` with ``df`` in one transaction."""
        restatements = (
            [self._restatement(scope)] if self.spec.restates_totals(scope) else []
        )
        self._load(
            self.spec.conform(df, scope),
            lambda _: self._condition(scope),
            *restatements,
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key in one transaction. Keys that contain a null never match."""
        self._load(self.spec.conform(df), self._has_key_in)

    def lacking(self, df: DataFrame) -> DataFrame:
        return self.spec.join_on_key(df, self.read(), "left_anti")

    def _load(
        self,
        df: DataFrame,
        delete_filter: Callable[[str], str] | None = None,
        *post_sql: str,
    ) -> int:
        """Write to a dedicated staging table, then insert its rows into the target in one transaction.

        ``delete_filter`` maps the staging table name to a predicate for the target rows to delete first.
        The ``post_sql`` statements run at the end of the transaction.

        Tasks commit independently, so a task retried after executor loss can write duplicate rows.
        A row count check detects this and retries the upload.
        """
        cols = ", ".join(name for name, _ in self._quoted_columns())
        exprs = ", ".join(
            self._uploaded(name, column) for name, column in self._quoted_columns()
        )
        df = checkpoint_to_storage(df)
        expected_count = df.count()
        for _ in range(_UPLOAD_ATTEMPTS):
            with self._upload_table() as staging:
                self._upload(df, staging)
                if self._count(staging) == expected_count:
                    delete = (
                        [f"DELETE FROM {self.name} WHERE {delete_filter(staging)}"]
                        if delete_filter
                        else []
                    )
                    self._execute(
                        *delete,
                        f"INSERT INTO {self.name} ({cols}) SELECT {exprs} FROM {staging}",
                        *post_sql,
                    )
                    return expected_count
        raise RuntimeError(
            f"No upload for {self.name} arrived with the {expected_count} rows that were sent"
        )

    def _uploaded(self, name: str, column: StructField) -> str:
        """Return the SQL expression that converts a staging column to its target type."""
        return (
            self._dialect.time_from_text.format(f"NULLIF({name}, '')")
            if _is_timestamp_ntz(column)
            else name
        )

    def _has_key_in(self, staging_table: str) -> str:
        predicates = []
        for column in (self.spec.schema[name] for name in self.spec.key):
            name = self._quoted(column.name)
            template = (
                self._dialect.exact_text
                if isinstance(column.dataType, StringType)
                else "{0}"
            )
            operands = f"{self.name}.{name}", self._uploaded(f"sent.{name}", column)
            predicates.append(" = ".join(map(template.format, operands)))
        return f"EXISTS (SELECT 1 FROM {staging_table} sent WHERE {' AND '.join(predicates)})"

    def _restatement(self, scope: Scope) -> str:
        period = self._quoted(self.spec.period)
        totals_sql = f"SELECT {period} AS total_of, count(*) AS total FROM {self.name} WHERE {{0}} GROUP BY {period}"
        return (
            f"UPDATE {self.name} SET {self._quoted(PERIOD_ROW_COUNT)} = "
            f"(SELECT total FROM ({totals_sql}) totals WHERE total_of = {self.name}.{period}) WHERE {{0}}"
        ).format(self._condition(Scope(scope.start, scope.end)))

    @contextmanager
    def _upload_table(self) -> Iterator[str]:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(
            f"{name} {'VARCHAR(32)' if _is_timestamp_ntz(column) else self._type(column)}"
            for name, column in self._quoted_columns()
        )
        self._execute(f"CREATE TABLE {staging_table} ({columns})")
        try:
            yield staging_table
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _upload(self, df: DataFrame, table: str) -> None:
        time_cols = [
            column.name for column in self.spec.schema if _is_timestamp_ntz(column)
        ]
        string_casts = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in time_cols
        }
        options = {
            "url": self.database.url,
            "batchsize": 10_000,
            **self.database.properties,
        }
        writer = (
            df.withColumns(string_casts)
            .write.format("jdbc")
            .options(**options)
            .mode("append")
        )
        writer.options(dbtable=table, numPartitions=self.database.connections).save()

    def _count(self, table: str) -> int:
        return self._numbers(f"SELECT count(*) FROM {table}")[0]

    def _condition(self, scope: Scope, *time_cols: str) -> str:
        predicates = ["1 = 1"]
        if scope.start or scope.end:
            ranges = (
                self._period_condition(scope, self.spec.schema[name])
                for name in time_cols or [self.spec.period]
            )
            predicates.append(f"({' OR '.join(ranges)})")
        if scope.facilities is not None:
            predicates.append(
                self._facility_condition(scope.facility_codes(self.spec.schema))
            )
        return " AND ".join(predicates)

    def _period_condition(self, scope: Scope, column: StructField) -> str:
        fmt = (
            "%Y-%m-%d"
            if isinstance(column.dataType, DateType)
            else "%Y-%m-%d %H:%M:%S.%f"
        )
        return " AND ".join(
            f"{self._quoted(column.name)} {op} '{bound:{fmt}}'"
            for op, bound in scope.limits()
        )

    def _facility_condition(self, codes: list[int] | list[str]) -> str:
        column = self._quoted("facility_id")
        if not codes:
            return "1 = 0"
        if isinstance(codes[0], int):
            return f"{column} IN ({', '.join(map(str, codes))})"
        if any(re.search(r"['\\]", code) for code in codes):
            raise ValueError("A facility code cannot hold quotes or backslashes")
        to_exact_text = self._dialect.exact_text.format
        literals = ", ".join(to_exact_text(f"'{code}'") for code in codes)
        return f"{to_exact_text(column)} IN ({literals})"

    def _quoted(self, name: str) -> str:
        return f"{self._dialect.quote}{name}{self._dialect.quote}"

    def _quoted_columns(self) -> list[tuple[str, StructField]]:
        return [(self._quoted(column.name), column) for column in self.spec.schema]

    def _type(self, column: StructField) -> str:
        if isinstance(column.dataType, StringType):
            return self._dialect.text_type
        return (
            self._dialect.time_type
            if _is_timestamp_ntz(column)
            else column.dataType.simpleString()
        )

    def _definition(self, column: StructField) -> str:
        default = (
            f" DEFAULT {self._dialect.load_time}" if column.name == LOAD_TIME else ""
        )
        return f"{self._quoted(column.name)} {self._type(column)}{default}{'' if column.nullable else ' NOT NULL'}"

    def _execute(self, *statements: str) -> None:
        with self.database.transaction(self.spark) as statement:
            for sql in statements:
                statement.execute(sql)

    def _numbers(self, sql: str) -> list[int]:
        """Run an aggregate query and return its single row as integers, with nulls read as 0."""
        with self.database.transaction(self.spark) as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

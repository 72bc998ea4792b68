"""Tables that operators can query by name with plain SQL, in either a SQL database or the Spark catalog."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from wardflow.sources import files
from wardflow.sources.database import Database, DatabaseTable
from wardflow.sources.scratch import checkpoint_to_storage
from wardflow.sources.spec import LOAD_TIME, TableSpec
from wardflow.sources.table import Table

_UTC_NOW = "convert_timezone(current_timezone(), 'UTC', localtimestamp())"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """A plain Parquet table ``schema.name`` under ``output``, created or re-registered if it is missing.

    Other writers may insert into it. An upsert rewrites the whole table as a new version and updates its
    catalog location, so it is best suited to small or append-only tables.
    """

    def __init__(self, spark: SparkSession, output: str, spec: TableSpec, schema: str):
        self.spark = spark
        self.spec = spec
        self.name = f"`{schema}`.`{spec.name}`"
        schema_path = files.qualified(spark, f"{output}/catalog")
        self._path = f"{schema_path}/{spec.name}"
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}{f' DEFAULT {_UTC_NOW}' * (field.name == LOAD_TIME)}"
            for field in spec.schema
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {_to_sql_literal(schema_path)}"
        )
        location = _to_sql_literal(self._folder())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet LOCATION {location}"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def lacking(self, df: DataFrame) -> DataFrame:
        return self.spec.join_on_key(df, self.read(), "left_anti")

    def append(self, df: DataFrame) -> None:
        """Insert rows by column name. If the load time column is omitted, the table's default applies."""
        columns = [
            name
            for name in self.spec.schema.names
            if name != LOAD_TIME or name in df.columns
        ]
        self.spark.sql(
            f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}",
            rows=self.spec.conform(df)[columns],
        )

    def upsert(self, df: DataFrame) -> None:
        temp_path = files.unique_path(self._path, ".draft")
        next_version_path = self._folder(ahead=1)
        self.spec.join_on_key(self.read(), df, "left_anti").union(
            self.spec.conform(df)
        ).write.parquet(temp_path)
        files.move(self.spark, temp_path, next_version_path)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_to_sql_literal(next_version_path)}"
        )

    def _folder(self, ahead: int = 0) -> str:
        latest_version = max(
            map(int, files.list_names(self.spark, self._path)), default=0
        )
        return f"{self._path}/{latest_version + ahead:06}"


def get_or_create_table(
    spark: SparkSession,
    spec: TableSpec,
    output: str,
    database: Database | None = None,
    schema: str | None = None,
) -> DatabaseTable | CatalogTable:
    """Open or create a table in ``database`` if given, otherwise in ``schema`` in the Spark catalog.

    If ``schema`` is omitted, ``default_schema`` derives a separate one for each output folder.
    """
    if database:
        return DatabaseTable(spark, database, spec).create_if_absent()
    return CatalogTable(spark, output, spec, schema or default_schema(output))


def default_schema(output: str) -> str:
    return f"wardflow_{hashlib.sha256(output.rstrip('/').encode()).hexdigest()[:12]}"


def update_where(
    table: Table | DatabaseTable | CatalogTable,
    condition: Column | str,
    assignments: Mapping[str, Column],
    using: DataFrame | None = None,
) -> int:
    """Apply ``assignments`` to non-key columns of rows matching ``condition`` and return the updated row count.

    If ``using`` is given, it is inner-joined on the table's key, and the condition and assignments may
    reference its other columns. The update is atomic.
    """
    key_columns = list(table.spec.key)
    if not key_columns or not assignments.keys() <= set(table.spec.schema.names) - set(
        key_columns
    ):
        raise ValueError(
            f"An update of {table.spec.name} needs a key, and can set only its other columns"
        )
    candidates_df = (
        table.read() if using is None else table.read().join(using, key_columns)
    )
    updates_df = checkpoint_to_storage(
        candidates_df.where(condition).withColumns(dict(assignments))
    )
    if count := updates_df.count():
        table.upsert(updates_df)
    return count

"""Primary-key tables in a relational database, for SQL-based dashboards.

Executors write rows to a staging table in parallel, and the database then merges them in a
single transaction. The driver's connection only issues statements and never transfers table data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from weirwatch import schemas
from weirwatch.functions.numbers import null_if_not_finite
from weirwatch.operators.execution import caching
from weirwatch.operators.merge import Merge, OnConflict

# Spark config prefix for the database connection: url, plus any JDBC properties.
SETTINGS_PREFIX = "spark.weirwatch.jdbc."

STAGING_ATTEMPTS = 3

# Types not listed here are stored as text; maps are serialized to JSON.
_SQL_TYPES = {
    schemas.TIME: "TIMESTAMP",
    schemas.DATE: "DATE",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.INT: "INTEGER",
    schemas.LONG: "BIGINT",
    schemas.FLAG: "BOOLEAN",
}

_UPDATE_TEMPLATES = {
    OnConflict.FILL: '"{0}" = COALESCE(staged."{0}", kept."{0}")',
    OnConflict.REPLACE: '"{0}" = staged."{0}"',
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types, string comparison rules and SQL syntax."""

    text_type: str
    key_text_type: str
    ignores_trailing_spaces: bool
    rename: str


DIALECTS = {
    "postgresql": Dialect("TEXT", "TEXT", False, 'ALTER TABLE "{}" RENAME TO "{}"'),
    "derby": Dialect("CLOB", "VARCHAR(32672)", True, 'RENAME TABLE "{}" TO "{}"'),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database client. The caller supplies all connection settings."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self):
        if not self.url.startswith(tuple(f"jdbc:{name}:" for name in DIALECTS)):
            raise ValueError(f"the JDBC address must be for one of {sorted(DIALECTS)}")

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """Create a client from the session config, or return None if no URL is configured."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, settings.pop("url"), settings) if "url" in settings else None

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect for the JDBC URL."""
        return DIALECTS[self.url.split(":")[1]]

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._connection() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), table, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == table:
                    return True
            return False

    def count(self, table: str) -> int:
        """Return the table's row count."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(
                f'SELECT COUNT(*) FROM "{table}"'
            )
            result.next()
            return result.getLong(1)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows from the executors, with one connection and transaction per partition."""
        df.write.jdbc(
            self.url, f'"{table}"', "append", {"batchsize": "5000", **self.properties}
        )

    def read(self, table: str, hash_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on a 32-bit hash. Filters are pushed down."""
        return self.spark.read.jdbc(
            self.url,
            f'"{table}"',
            column=hash_column,
            lowerBound=-(1 << 31),
            upperBound=1 << 31,
            numPartitions=self.connections,
            properties={"fetchsize": "10000", **self.properties},
        )

    @contextmanager
    def _connection(self) -> Iterator:
        """Connect through Spark's JDBC connection factory, so the same driver JARs are used."""
        jvm = self.spark._jvm
        scala_properties = jvm.PythonUtils.toScalaMap(dict(self.properties))
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_properties
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            if not connection.isClosed():
                connection.rollback()
                connection.close()


@dataclass(frozen=True)
class DatabaseTable:
    """A database table whose schema and primary key are defined by a merge spec.

    The table is created on first write. NaN and infinite values are stored as null, since not
    every database supports them.
    """

    database: Database
    name: str
    merge: Merge
    _one_at_a_time: Lock = field(default_factory=Lock, repr=False, compare=False)

    def __post_init__(self):
        if not self.name.isidentifier():
            raise ValueError(f"not a plain table name: {self.name!r}")
        if self.merge.null_keys:
            raise ValueError("a primary key cannot be null")

    def load(self, df: DataFrame) -> None:
        """Insert rows, skipping keys that already exist. Keys must be unique within ``df``."""
        self._apply(self.merge.conform(_nullify_non_finite(df)), OnConflict.IGNORE)

    def upsert(
        self,
        writes: DataFrame,
        writer: str = "",
        batch: int | None = None,
        *,
        cached: bool = False,
        count: int | None = None,
    ) -> None:
        """Atomically upsert ``writes`` in ``write_no`` order, after all earlier upserts.

        Replaying the last batch is idempotent, so batches do not need to be tracked.
        """
        if "write_no" not in writes.columns:
            writes = writes.withColumn("write_no", F.lit(0))
        self._apply(
            self.merge.collapse(_nullify_non_finite(writes)), self.merge.on_conflict
        )

    def read(self) -> DataFrame:
        """Read the table lazily. The result reflects its contents at scan time."""
        parsed_maps = {
            name: F.from_json(name, dtype) for name, dtype in self._maps.items()
        }
        df = self.database.read(self.name, "key_hash").withColumns(parsed_maps)
        return df.select(*self.merge.schema.names)

    @property
    def _maps(self) -> dict[str, MapType]:
        dtypes = {f.name: f.dataType for f in self.merge.schema}
        return {
            name: dtype for name, dtype in dtypes.items() if isinstance(dtype, MapType)
        }

    @property
    def _text_keys(self) -> list[str]:
        return [
            key
            for key in self.merge.keys
            if self.merge.schema[key].dataType == schemas.TEXT
        ]

    @property
    def _lengths(self) -> dict[str, str]:
        """Length columns that keep string keys distinct if the database ignores trailing spaces."""
        padded_keys = (
            self._text_keys if self.database.dialect.ignores_trailing_spaces else []
        )
        return {f"{key}_length": key for key in padded_keys}

    @property
    def _primary_key(self) -> list[str]:
        return [*self.merge.keys, *self._lengths]

    @property
    def _columns(self) -> dict[str, str]:
        """The SQL type of every stored column."""
        dialect = self.database.dialect
        types = {
            f.name: _SQL_TYPES.get(f.dataType, dialect.text_type)
            for f in self.merge.schema
        }
        types |= dict.fromkeys(self._text_keys, dialect.key_text_type)
        types |= dict.fromkeys([*self._lengths, "key_hash"], "INTEGER")
        return types | {name: f"{types[name]} NOT NULL" for name in self._primary_key}

    def _apply(self, df: DataFrame, on_conflict: OnConflict) -> None:
        derived_cols = {
            name: F.to_json(name, {"ignoreNullFields": "false"}) for name in self._maps
        }
        derived_cols |= {name: F.length(key) for name, key in self._lengths.items()}
        derived_cols["key_hash"] = F.hash(*self.merge.keys)
        output_df = df.withColumns(derived_cols).select(*self._columns)
        with self._one_at_a_time, caching() as cache:
            staging_df = cache(
                output_df.repartition(self.database.connections, *self.merge.keys)
            )
            if not any(
                self._try(staging_df, on_conflict) for _ in range(STAGING_ATTEMPTS)
            ):
                raise RuntimeError(
                    "the staging table never held exactly the rows that were sent"
                )

    def _try(self, df: DataFrame, on_conflict: OnConflict) -> bool:
        """Stage and merge ``df``. On the first write, rename the staging table to the target.

        If an executor is lost just after committing, the retried task stages duplicate rows.
        The row count check detects this and returns False without changing the target.
        """
        database = self.database
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        column_defs = ", ".join(
            f'"{name}" {sql_type}' for name, sql_type in self._columns.items()
        )
        database.execute(f'CREATE TABLE "{staging_table}" ({column_defs})')
        try:
            database.append(df, staging_table)
            if database.count(staging_table) != df.count():
                return False
            if database.has_table(self.name):
                database.execute(*self._merge_statements(staging_table, on_conflict))
            else:
                add_key_sql = f'ALTER TABLE "{staging_table}" ADD PRIMARY KEY ({_quote_identifiers(self._primary_key)})'
                database.execute(
                    add_key_sql,
                    database.dialect.rename.format(staging_table, self.name),
                )
            return True
        finally:
            if database.has_table(staging_table):
                database.execute(f'DROP TABLE "{staging_table}"')

    def _merge_statements(
        self, staging_table: str, on_conflict: OnConflict
    ) -> Iterator[str]:
        join_condition = " AND ".join(
            f'kept."{name}" = staged."{name}"' for name in self._primary_key
        )
        yield f'LOCK TABLE "{self.name}" IN EXCLUSIVE MODE'
        if template := _UPDATE_TEMPLATES.get(on_conflict):
            immutable_cols = {*self.merge.keys, *self.merge.set_once}
            updates = (
                template.format(name)
                for name in self.merge.schema.names
                if name not in immutable_cols
            )
            yield f"""MERGE INTO "{self.name}" kept USING "{staging_table}" staged ON {join_condition}
                WHEN MATCHED THEN UPDATE SET {", ".join(updates)}"""
        yield f"""INSERT INTO "{self.name}" ({_quote_identifiers(self._columns)})
            SELECT {_quote_identifiers(self._columns)} FROM "{staging_table}" staged
            WHERE NOT EXISTS (SELECT 1 FROM "{self.name}" kept WHERE {join_condition})"""


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: null_if_not_finite(name)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)

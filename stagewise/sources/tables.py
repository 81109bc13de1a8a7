"""Loading raw tables under their declared schemas.

A table is read from ``{root}/{name}.parquet`` (a file or a folder of part
files). The file schema is compared with the declared one before any row is
read: a missing column or a column of another type raises
``SchemaMismatchError`` instead of silently producing NULLs. The returned
DataFrame projects the declared columns in declared order, so column pruning
and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.session import scratch_path
from stagewise.sources.schemas import RAW_SCHEMAS


class SchemaMismatchError(ValueError):
    """A table on disk does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        got = found.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType:
            problems.append(f"column {f.name} is {got.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table and check it against its declared schema."""
    declared = schema if schema is not None else RAW_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(name, df.schema, declared)
    return df.select(*[df[f.name] for f in declared.fields])


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read one raw table by its catalog name and check it against its declared schema."""
    df = spark.table(f"{database}.{name}")
    check_schema(name, df.schema, RAW_SCHEMAS[name])
    return df.select(*[df[f.name] for f in RAW_SCHEMAS[name].fields])


def register_tables(spark: SparkSession, root: str, database: str = "raw") -> None:
    """Make the raw tables of a folder available as ``<database>.<table>``.

    They become views, so files stay where they are and a second call points the names to
    another folder. A real table of the same name is never replaced; it raises an error."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, 'catalog')}'")
    for name in RAW_SCHEMAS:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{table_path(root, name)}`")


@dataclass
class RawTables:
    """Lazily loaded raw tables of one snapshot folder, or of a catalog database
    (``RawTables(spark, "", "raw")``), which makes the folder needless.

    Each table is read (and schema-checked) once per instance; the DataFrames
    are plain lazy plans, so unused columns never leave the scan.
    """

    spark: SparkSession
    root: str
    database: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)
    _given: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_catalog_table(self.spark, self.database, name) if self.database else read_table(
                self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def fingerprint(self) -> str:
        """Equal for equal inputs: names, sizes and times of the raw tables' files, and the
        plans of tables given as DataFrames. No file is opened."""
        given = [f"{name}={df.semanticHash()}" for name, df in sorted(self._given.items())]
        if self.root or self.database:
            paths = [file for name in RAW_SCHEMAS for file in self.table(name).inputFiles()] if self.database else (
                f"{self.root.rstrip('/')}/{{{','.join(RAW_SCHEMAS)}}}.parquet")
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            given.append(str(files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]))
        return " ".join([self.root, *given])

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict, root: str = "") -> "RawTables":
        """Tables given as DataFrames (for example a snapshot assembled by a
        caller); missing tables are still read from ``root``."""
        t = cls(spark, root)
        for name, df in frames.items():
            check_schema(name, df.schema, RAW_SCHEMAS[name])
            t._cache[name] = t._given[name] = df.select(*[f.name for f in RAW_SCHEMAS[name].fields])
        return t

    def with_tables(self, **frames: DataFrame) -> "RawTables":
        """A copy with some tables replaced."""
        t = RawTables(self.spark, self.root, self.database)
        t._cache.update(self._cache)
        t._cache.update(frames)
        t._given.update(self._given | frames)
        return t

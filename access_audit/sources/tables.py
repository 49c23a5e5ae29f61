"""Readers for the audit tables.

Every reader takes an explicit path and applies the declared schema, so the
Parquet scan gets column pruning and filter pushdown and no schema inference
pass over the files is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from access_audit import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder holding one Parquet file or folder per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from ``path`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)


class AuditTables:
    """The input tables of one data set, read lazily with declared schemas.

    ``AuditTables(spark, "/data/audit")`` expects ``attempts.parquet``,
    ``profiles.parquet`` and so on inside that folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def attempts(self) -> DataFrame:
        return self.read("attempts")

    @property
    def profiles(self) -> DataFrame:
        return self.read("profiles")

    @property
    def profile_changes(self) -> DataFrame:
        return self.read("profile_changes")

    @property
    def auth_users(self) -> DataFrame:
        return self.read("auth_users")

    @property
    def role_routes(self) -> DataFrame:
        return self.read("role_routes")

    @property
    def message_templates(self) -> DataFrame:
        return self.read("message_templates")


def stream_path(tables_dir: str, name: str) -> str:
    """A file-stream path for table ``name`` that works for a single file or a folder of files.

    A file stream needs a folder or a glob; the one-character class makes the
    table's own name a glob that matches exactly that name.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"

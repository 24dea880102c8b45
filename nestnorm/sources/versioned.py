"""Stored tables kept as immutable Parquet versions and published through the catalog.

Plain Parquet has no MERGE or DELETE, and a table cannot be overwritten while it is being
read. So every change writes a complete new version folder; once its checks pass, the
catalog table is repointed to it with ``ALTER TABLE .. SET LOCATION``, which readers see
atomically. A failed check leaves the published version untouched.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTables:
    """A set of versioned tables under ``root``, registered in one catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"nestnorm_{uuid.uuid4().hex[:12]}"
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.database):
            raise ValueError(f"bad database name {self.database!r}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")
        self._published: dict[str, str] = {}
        self._counter: dict[str, int] = {}

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def published_path(self, name: str) -> str | None:
        if name in self._published:
            return self._published[name]
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else None

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def version_path(self, name: str, version: str | None = None) -> str:
        if version is None:
            self._counter[name] = self._counter.get(name, 0) + 1
            version = f"{self._counter[name]:06d}-{uuid.uuid4().hex[:8]}"
        return f"{self.root}/{name}/v={version}"

    def write(self, name: str, df: DataFrame, version: str | None = None) -> str:
        """Write ``df`` as a new, unpublished version and return its path."""
        path = self.version_path(name, version)
        df.write.mode("overwrite").parquet(path)
        return path

    def read_version(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def publish(self, name: str, path: str) -> None:
        """Make ``path`` the published version of ``name``."""
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.qualified(name))
        else:
            self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{path}'")
        self._published[name] = path

"""Input tables of one data folder and the stage folders derived from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..sources.storage import job_folder, state_folder
from ..sources.tables import read_table, table_path


@dataclass
class Tables:
    """Lazily read input tables stored as ``<root>/<name>.parquet``."""
    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def folder(self, job: str, inputs: list[str], **params) -> str:
        """Stage folder of ``job`` for these inputs and parameters."""
        return job_folder(self.spark, job, [self.path(n) for n in inputs], params)

    def state(self, name: str) -> str:
        """Folder of the lasting table ``name`` of this data folder."""
        return state_folder(self.spark, name, self.root)

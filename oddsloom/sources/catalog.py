"""Stored tables that can be queried by name in plain SQL, without this library.

Each table is published as a view in Spark's session catalog that points to one committed version. Overwriting a catalog
table would drop it first, leaving no table if the job were then interrupted. A view swaps its data and schema
atomically once the new version is committed, and running queries keep reading the version they started with.

Views last as long as the catalog does: for the session by default, and permanently with a metastore.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsloom.sources.store import StoredTable, resolve_hadoop_path


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


class CatalogTable(StoredTable):
    """A Parquet table in a folder, published as the view ``name`` or ``database.name``.

    If a physical table already has that name, publishing fails and leaves it unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, name: str) -> None:
        super().__init__(spark, path)
        self._name = _quote_identifier(*name.split("."))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df``, point the view at the new version, and return the rows as read back."""
        stored_df = super().replace(df, partition_by)
        self.register()
        return stored_df

    def register(self) -> None:
        """Point the view at the latest committed version. Call this to restore the view in a new catalog."""
        if not (folders := self.current_folders()):
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        fs, version_path = resolve_hadoop_path(self.spark, folders[0])
        command = (
            "ALTER VIEW"
            if self.spark.catalog.tableExists(self._name)
            else "CREATE VIEW IF NOT EXISTS"
        )
        version_identifier = _quote_identifier(
            "parquet", fs.makeQualified(version_path).toString()
        )
        self.spark.sql(f"{command} {self._name} AS SELECT * FROM {version_identifier}")

    def as_published(self) -> DataFrame | None:
        """Return a snapshot of the view, unaffected by later versions, or None if the table was never written."""
        if not self.exists():
            return None
        if not self.spark.catalog.tableExists(self._name):
            self.register()
        return self.spark.table(self._name)

"""SQL access for analysts: named tables, and queries saved as virtual datasets."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postloom.functions.names import quoted
from postloom.sources.database import Database
from postloom.sources.folders import Folder


class Workbench:
    """Runs SQL in one database. Saved datasets are views, so they store no rows and reflect their source tables."""

    def __init__(self, database: Database):
        self._database = database
        self._spark = database.spark

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register Parquet files as an external table, unless the name already exists."""
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted(self._database.name, name)} ({schema.toDDL()})"
            " USING parquet LOCATION :path",
            {"path": Folder(self._spark, path).uri},
        )

    def query(self, sql: str, **parameters: object) -> DataFrame:
        """Run SQL over tables and saved datasets, binding ``parameters`` to markers like ``:name``."""
        with self._database.current():
            return self._spark.sql(sql, parameters)

    def save(self, name: str, sql: str) -> None:
        """Create or replace a named view for the query."""
        self.query(f"CREATE OR REPLACE VIEW {quoted(name)} AS {sql}")

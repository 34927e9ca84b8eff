"""Export envelopes as CSV files for tools that only read CSV."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.sources.schemas import LANDED_AT, PAYLOAD, RAW_ID, STRING, record
from postloom.sources.snapshots import SnapshotTable

_CSV_SCHEMA = record(dict.fromkeys((RAW_ID, LANDED_AT, PAYLOAD), STRING))
# Follow RFC 4180. By default Spark escapes with backslashes and trims whitespace.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


class CsvDestination:
    """A directory of CSV files with a header and three columns: id, ingestion time and the payload as JSON."""

    def __init__(self, spark: SparkSession, path: str, payload: StructType):
        self._files = SnapshotTable(
            spark, path, _CSV_SCHEMA, format="csv", options=_DIALECT
        )
        self._payload = payload

    def write(
        self, envelopes: DataFrame, mode: Literal["append", "overwrite"] = "append"
    ) -> int:
        """Append the envelopes to the current snapshot or overwrite it, and return the number of rows written."""
        writers = {"append": self._files.append, "overwrite": self._files.replace}
        if mode not in writers:
            raise ValueError(f"Unknown mode {mode!r}; use one of {sorted(writers)}")
        return writers[mode](envelopes.withColumn(PAYLOAD, F.to_json(PAYLOAD)))["rows"]

    def read(self) -> DataFrame:
        """Read the current snapshot, parsing payloads with their declared schema."""
        envelopes = self._files.read().fillna("", [RAW_ID, LANDED_AT])
        return envelopes.withColumn(PAYLOAD, F.from_json(PAYLOAD, self._payload))

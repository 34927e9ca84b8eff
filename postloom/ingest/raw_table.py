"""Raw tables in a data directory, loaded by full or incremental syncs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.actions import observe
from postloom.operators.bounded import create_local_df
from postloom.operators.joins import anti_join
from postloom.operators.ranking import min_row_per_key
from postloom.sources.folders import Folder
from postloom.sources.formats import PARQUET, FileFormat
from postloom.sources.inputs import table_path
from postloom.sources.schemas import (
    INPUT_SCHEMAS,
    INT,
    PAYLOAD_HASH,
    RAW_ID,
    STRING,
    record,
)


@dataclass(frozen=True)
class SyncReport:
    run_no: int
    appended: int
    skipped: int
    rejected: int = 0


class RawTable:
    """An append-only table of complete envelopes, each tagged with the ``run_no`` that wrote it.

    Source data that does not fit the declared payload schema is preserved as JSON in ``body``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        storage: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._storage = storage
        self._path = table_path(data_dir, name, storage)
        self._schema = record(INPUT_SCHEMAS[name], run_no=INT, body=STRING)
        self._identity = [
            column
            for column in ("collection_name", PAYLOAD_HASH)
            if column in self._schema.names
        ]

    def read(self) -> DataFrame:
        if not any(Folder(self.spark, self._path).names()):
            return create_local_df(self.spark, self._schema)
        return self._storage.read(self.spark, self._path, self._schema)

    def next_run_no(self) -> int:
        [last_run_no] = self.read().agg(F.max("run_no")).first()
        return (last_run_no or 0) + 1

    def sync(
        self, source_df: DataFrame, run_no: int, incremental: bool = True
    ) -> SyncReport:
        """Append envelopes. If ``incremental``, append only the earliest for each payload new to its collection."""
        new_df = self._unseen(source_df) if incremental else source_df
        extra_cols = {"run_no": F.lit(run_no)} | (
            {} if "body" in new_df.columns else {"body": F.lit(None).cast(STRING)}
        )
        observed_df, observation = observe(
            new_df.withColumns(extra_cols).select(*self._schema.names)
        )
        self._storage.append(observed_df, self._path)
        appended_count = observation.get["rows"]
        return SyncReport(
            run_no,
            appended_count,
            skipped=source_df.count() - appended_count if incremental else 0,
        )

    def _unseen(self, source_df: DataFrame) -> DataFrame:
        """Deduplicate incoming envelopes and drop those already stored.

        Deduplication uses only the narrow key and ID columns; wide payloads enter only the final semi join.
        """
        earliest_df = min_row_per_key(
            source_df.select(*self._identity, RAW_ID), self._identity
        )
        new_ids = anti_join(earliest_df, self.read(), self._identity).select(RAW_ID)
        return source_df.join(new_ids, RAW_ID, "left_semi")

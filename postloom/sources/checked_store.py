"""Write accepted and rejected rows to separate partitions in a single pass."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from postloom.operators.actions import observe
from postloom.sources.folders import isolated_staging_options
from postloom.sources.schemas import STRING, record

ACCEPTED, REJECTED = "accepted", "rejected"
VALIDATION_SCHEMA = record(reasons=ArrayType(STRING), outcome=STRING)


def is_valid_row() -> Column:
    """Return a predicate that is true when a validated row has no rejection ``reasons``."""
    return F.size("reasons") == 0


def with_outcome(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        "outcome", F.when(is_valid_row(), ACCEPTED).otherwise(REJECTED)
    )


@dataclass(frozen=True)
class ValidatedStore:
    """Rows of ``schema`` with their ``reasons``, partitioned into ``outcome=accepted`` and ``outcome=rejected``.

    A single write populates both partitions, so the input is parsed once and each row goes to exactly one of them.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def _routed(self, validated_df: DataFrame) -> DataFrame:
        return with_outcome(validated_df.select(*self.schema.names, "reasons"))

    def append(self, validated_df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append the rows and return the ``accepted`` and ``rejected`` counts, plus any additional ``metrics``."""
        counts = {
            ACCEPTED: F.count_if(is_valid_row()),
            REJECTED: F.count_if(~is_valid_row()),
        }
        observed_df, observation = observe(
            self._routed(validated_df), **counts, **metrics
        )
        observed_df.write.options(**isolated_staging_options()).partitionBy(
            "outcome"
        ).mode("append").parquet(self.path)
        return observation.get

    def stream_writer(self, validated_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with exactly-once semantics. Do not mix it with :meth:`append`."""
        return (
            self._routed(validated_df)
            .writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(record(self.schema, VALIDATION_SCHEMA)).parquet(
            self.path
        )

    def accepted(self) -> DataFrame:
        return (
            self.read().filter(F.col("outcome") == ACCEPTED).drop("outcome", "reasons")
        )

    def rejected(self) -> DataFrame:
        return self.read().filter(F.col("outcome") == REJECTED).drop("outcome")

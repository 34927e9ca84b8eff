"""Read the input tables of the training data jobs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from postloom.sources.folders import Folder
from postloom.sources.inputs import table_path

# Text processing is expensive, so even this much input justifies a separate task.
TASK_BYTES = 2 << 20
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table, including any extra columns.

    A small single-file table may have just one row group, which only one task can read, so it is repartitioned.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    folder = Folder(spark, data_dir)
    file_name = f"{name}.parquet"
    file_size = folder.size(file_name) if folder.has_file(file_name) else 0
    num_partitions = min(file_size // TASK_BYTES, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and file_size < ROW_GROUP_BYTES
        else df
    )

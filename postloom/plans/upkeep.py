"""Audit and rebuild a warehouse in which append-only loads have left orphan and duplicate rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.actions import run_concurrently
from postloom.operators.bounded import create_local_df
from postloom.operators.joins import union_all
from postloom.operators.partitions import default_partition_count
from postloom.operators.ranking import top_n_per_group
from postloom.sources.database import Database
from postloom.sources.inputs import Star
from postloom.sources.schemas import CHILD_SCHEMAS, LONG, fields, record

# A key is hot when its row count exceeds both this fraction of an average task's rows and MIN_HOT_ROWS.
HOT_TASK_SHARE = 0.1
MIN_HOT_ROWS = 1000
MAX_HOT_KEYS = 1000


def _count_and_deduplicate_hot_keys(df: DataFrame, key: str) -> tuple[int, DataFrame]:
    """Return the input row count and ``df`` with duplicate rows removed for hot keys only.

    Identical rows go to the same range partition, so heavily duplicated rows must be removed first to avoid skew.
    Hot keys are estimated from the key column alone; missing one affects performance but not correctness.
    """
    key_hash = F.xxhash64(key)
    top_keys_expr = f"approx_top_k(hashed, {MAX_HOT_KEYS}, {MAX_HOT_KEYS})"
    row_count, key_counts = (
        df.select(key_hash.alias("hashed"))
        .selectExpr("count(*)", top_keys_expr)
        .first()
    )
    threshold = max(
        HOT_TASK_SHARE * row_count / default_partition_count(df.sparkSession),
        MIN_HOT_ROWS,
    )
    if hot_hashes := [value for value, count in key_counts if count > threshold]:
        df = df.filter(~key_hash.isin(hot_hashes)).union(
            df.filter(key_hash.isin(hot_hashes)).distinct()
        )
    return row_count, df


def _deduplicate_and_range_partition(
    df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate, range-partition and sort within partitions by ``order_by``, using one shuffle and one sort."""
    row_hash = F.xxhash64(*df.columns)
    partitioned_df = df.repartitionByRange(*order_by, row_hash).withColumn(
        "_digest", row_hash
    )
    # Deduplicate on all columns. Including the row hash tells Spark that duplicates are already co-located.
    dedup_columns = list(dict.fromkeys([*order_by, *partitioned_df.columns]))
    return top_n_per_group(partitioned_df, dedup_columns, order_by, 1).select(
        *df.columns
    )


def rebuild_tables(star: Star, target: Database) -> DataFrame:
    """Deduplicate the tables into ``target`` and return row counts and key statistics for each.

    Files cover disjoint key ranges, so a key lookup reads few of them. Range partitioning also uses a hash of
    the whole row, which lets a hot key span several files.
    """

    def copy_table(name: str) -> tuple:
        df, spec = star[name], target.specs[name]
        rows_read, reduced_df = _count_and_deduplicate_hot_keys(df, spec.key)
        deduped_df = _deduplicate_and_range_partition(
            target.unseen(name, reduced_df), [*spec.partition_by, *spec.order_by]
        )
        return name, spec.key, rows_read, target.insert(name, deduped_df)

    with target.current():
        copy_stats = run_concurrently(target.spark, copy_table, star).values()

    keys_df = union_all(
        target.table(name).select(
            F.lit(name).alias("table_name"), F.col(target.specs[name].key).alias("key")
        )
        for name in star
    )
    key_stats_df = (
        keys_df.distinct()
        .groupBy("table_name")
        .agg(
            F.count("*").alias("distinct_keys"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
    report_df = create_local_df(
        target.spark,
        record(
            fields("table_name key_column"), fields("rows_read rows_inserted", LONG)
        ),
        copy_stats,
    )
    return report_df.join(key_stats_df, "table_name", "left").fillna(0)


def audit_foreign_keys(
    parent_keys_df: DataFrame, relations: Mapping[str, DataFrame]
) -> DataFrame:
    """For each named foreign key column, count the values that match no parent row and those that match several.

    All key columns are counted in a single aggregation. There is no join, so neither hot keys nor
    duplicate parent keys can cause fan-out.
    """
    key_dfs = [parent_keys_df, *relations.values()]
    all_keys_df = union_all(
        df.toDF("key").withColumn("side", F.lit(side))
        for side, df in enumerate(key_dfs)
    )
    key_counts_df = all_keys_df.groupBy("key").agg(
        *(
            F.count_if(F.col("side") == side).alias(f"rows_{side}")
            for side in range(len(key_dfs))
        )
    )
    parent_count = F.col("rows_0")
    findings = []
    for side, relation in enumerate(relations, 1):
        child_count = F.col(f"rows_{side}")
        metrics = {
            "checked_rows": child_count,
            "orphan_rows": F.when(parent_count == 0, child_count),
            "orphan_keys": F.when((parent_count == 0) & (child_count > 0), 1),
            "ambiguous_rows": F.when(parent_count > 1, child_count),
        }
        totals = (
            F.zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()
        )
        findings.append(F.struct(F.lit(relation).alias("relation"), *totals))
    return key_counts_df.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def audit_star(star: Star) -> DataFrame:
    """Check referential integrity from the five child tables to posts, and from authors and mentions to users."""
    post_refs = {name: star[name].select("tweet_id") for name in CHILD_SCHEMAS}
    user_refs = {
        "authors": star["tweets"].select("user_id"),
        "mentioned_users": star["mentions"].select("user_id"),
    }
    return audit_foreign_keys(star["tweets"].select("tweet_id"), post_refs).unionByName(
        audit_foreign_keys(star["users"].select("user_id"), user_refs)
    )

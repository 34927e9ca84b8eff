"""Precompute every chart's aggregates so that opening the dashboard never scans the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.dashboard.records import TREND_TASKS
from postloom.functions.times import day_start, hour_start
from postloom.graph.mentions import interactions
from postloom.operators.bounded import create_local_df
from postloom.operators.joins import union_all
from postloom.sources.inputs import Star
from postloom.sources.schemas import LONG, STRING, LABEL_TASKS, TIME, record
from postloom.sources.snapshots import SnapshotTable

# Chart points are keyed by period, category and name within the category. Unused key columns are null.
CHART_POINTS_SCHEMA = record(
    period_start=TIME, category=STRING, name=STRING, records=LONG, chart=STRING
)

_GRAINS = ("day", "hour")
_TIME_AND_LABEL_CHARTS = {
    **{grain: (grain, None) for grain in _GRAINS},
    **{task: (None, task) for task in LABEL_TASKS},
    **{f"{task}_{grain}": (grain, task) for task in TREND_TASKS for grain in _GRAINS},
}


def _compute_time_and_label_points(tweets: DataFrame) -> DataFrame:
    """Compute the ten time and label charts in a single scan by rolling up one small hourly aggregate."""
    hourly_counts = tweets.groupBy(
        hour_start(F.col("created_at")).alias("hour"), *LABEL_TASKS
    ).count()
    stack_args = ", ".join(
        f"'{chart}', {grain or 'NULL'}, {task or 'NULL'}"
        for chart, (grain, task) in _TIME_AND_LABEL_CHARTS.items()
    )
    return (
        hourly_counts.withColumn("day", day_start(F.col("hour")))
        .selectExpr(
            f"stack({len(_TIME_AND_LABEL_CHARTS)}, {stack_args}) AS (chart, period_start, category)",
            "count",
        )
        .groupBy("chart", "period_start", "category")
        .agg(F.sum("count").alias("records"))
    )


def _get_chart_source_rows(star: Star) -> dict[str, DataFrame]:
    """Return the rows to count for each chart other than the time and label charts."""
    two_dimension_sources = {
        "user_sentiment": star["tweets"].select("user_id", "sentiment"),
        "interactions": interactions(star["tweets"], star["mentions"]).select(
            "author_id", "mentioned_id"
        ),
        "annotations": star["annotations"].select("type", "annotation"),
        "contexts": star["context_annotations"].select("domain", "entity"),
    }
    return {
        **{
            chart: df.toDF("category", "name")
            for chart, df in two_dimension_sources.items()
        },
        "hashtags": star["hashtags"]
        .selectExpr("tag AS category")
        .filter("category <> ''"),
        "links": star["urls"]
        .selectExpr("display_url AS category")
        .filter("category <> ''"),
    }


def get_chart_store(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table of dashboard points, partitioned by chart."""
    return SnapshotTable(spark, path, CHART_POINTS_SCHEMA, partition_by=["chart"])


def refresh_charts(star: Star, store: SnapshotTable) -> DataFrame:
    """Replace all charts atomically, so readers never see a partial refresh, and return each chart's stored counts."""
    chart_sources = _get_chart_source_rows(star)
    other_points = (
        df.groupBy(*df.columns).agg(
            F.count("*").alias("records"), F.lit(chart).alias("chart")
        )
        for chart, df in chart_sources.items()
    )
    store.replace(
        union_all([_compute_time_and_label_points(star["tweets"]), *other_points])
    )

    charts = create_local_df(
        store.spark,
        record(chart=STRING),
        zip([*_TIME_AND_LABEL_CHARTS, *chart_sources]),
    )
    counts = (
        store.read()
        .groupBy("chart")
        .agg(F.count("*").alias("points"), F.sum("records").alias("records"))
    )
    return charts.join(counts, "chart", "left").fillna(0)

"""Forecast hourly record counts as a search query's recent level times its weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK

# Exponential decay factor per week, used to weight history when estimating the level.
WEEKLY_DECAY = 0.7
# Prior strength: records in an hour of the week at which a query's own seasonality and the global one weigh equally.
SEARCH_SEASONALITY_PRIOR_RECORDS = 120
# Prior strength: records at which the global hour-of-week and hour-of-day estimates weigh equally.
WEEKLY_SEASONALITY_PRIOR_RECORDS = 5


def forecast_next_week(hourly_counts: DataFrame, start_hour: Column) -> DataFrame:
    """Forecast the 168 hours from ``start_hour``, given ``records`` per ``search_query`` and epoch ``hour``.

    Uses only the hours from each query's first record up to ``start_hour``. Outliers are capped near the median
    for their hour of the week (``slot``). A seasonal index is the ratio of a slot to the average hour. Where a
    query has little or no history in a slot, its index shrinks toward the global index, which in turn shrinks
    toward the hour-of-day index. The ``forecast`` is the median of a Poisson distribution with the expected
    rate, which minimises absolute error.
    """
    query_window = Window.partitionBy("search_query")
    median = F.median("records").over(Window.partitionBy("search_query", "slot"))
    slot_stats = (
        _build_hourly_grid(hourly_counts.filter(F.col("hour") < start_hour), start_hour)
        .withColumn(
            "calm",
            F.when(
                F.col("records").isNotNull(),
                F.least("records", median + 3 * F.sqrt(median) + 3),
            ),
        )
        .groupBy("search_query", "slot")
        .agg(
            F.count("calm").alias("hours"),
            F.zeroifnull(F.sum("calm")).alias("seen"),
            F.sum(F.col("calm") * F.col("recency")).alias("recent"),
            F.sum("recency").alias("recency"),
        )
        .withColumn(
            "if_even",
            F.col("hours")
            * F.sum("seen").over(query_window)
            / F.sum("hours").over(query_window),
        )
    )

    def pooled_seasonality(key: Column, prior: Column) -> Column:
        observed, expected = (
            F.sum(name).over(Window.partitionBy(key)) for name in ("seen", "if_even")
        )
        return (observed + WEEKLY_SEASONALITY_PRIOR_RECORDS * prior) / (
            expected + WEEKLY_SEASONALITY_PRIOR_RECORDS
        )

    seasonality = (
        F.col("seen") + SEARCH_SEASONALITY_PRIOR_RECORDS * F.col("weekly")
    ) / (F.col("if_even") + SEARCH_SEASONALITY_PRIOR_RECORDS)
    level = F.sum("recent").over(query_window) / F.sum(
        seasonality * F.col("recency")
    ).over(query_window)
    return (
        slot_stats.withColumn(
            "daily", pooled_seasonality(F.col("slot") % HOURS_PER_DAY, F.lit(1))
        )
        .withColumn("weekly", pooled_seasonality(F.col("slot"), F.col("daily")))
        .select(
            "search_query",
            (start_hour + F.col("slot")).alias("hour"),
            F.floor(level * seasonality + 1 / 3).cast("double").alias("forecast"),
        )
    )


def _build_hourly_grid(history: DataFrame, start_hour: Column) -> DataFrame:
    """Build a row per query and hour since its first record, with 0 ``records`` in gaps and null in the forecast week."""
    is_past = F.col("hour") < start_hour
    return (
        history.groupBy("search_query")
        .agg(F.min("hour").alias("first_hour"))
        .select(
            "search_query",
            F.explode(F.sequence("first_hour", start_hour + HOURS_PER_WEEK - 1)).alias(
                "hour"
            ),
        )
        .join(history, ["search_query", "hour"], "left")
        .select(
            "search_query",
            F.pmod(F.col("hour") - start_hour, F.lit(HOURS_PER_WEEK)).alias("slot"),
            F.when(
                is_past,
                F.pow(
                    F.lit(WEEKLY_DECAY), (start_hour - F.col("hour")) / HOURS_PER_WEEK
                ),
            ).alias("recency"),
            F.when(is_past, F.zeroifnull("records")).alias("records"),
        )
    )

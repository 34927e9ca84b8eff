"""Dashboard queries over the warehouse tables in a data directory.

Every chart accepts the side-panel ``filters``, each specified as the fields of
:class:`postloom.dashboard.filters.Filter`. Filter scopes refer to a single-chart job by its function name.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from postloom.dashboard import content, panel, people, records
from postloom.dashboard.charts import Chart, ChartLibrary
from postloom.dashboard.filters import (
    FilterSettings,
    compute_filtered_charts,
    filter_star_for_chart,
    parse_filters,
)
from postloom.dashboard.records import TREND_TASKS
from postloom.dashboard.refresh import get_chart_store, refresh_charts
from postloom.dashboard.workbench import Workbench
from postloom.operators.joins import union_all
from postloom.sources.database import Database
from postloom.sources.folders import Folder, resolve_output_folder
from postloom.sources.inputs import read_star, list_star_tables, table_path
from postloom.sources.schemas import STAR_SCHEMAS

# One month of negative English posts from two searches. The sentiment chart keeps all sentiments for comparison.
NEGATIVE_MONTH_FILTERS = (
    {"column": "search_query", "one_of": ["movie", "season 8"]},
    {"column": "language", "equals": "en"},
    {"column": "created_at", "between": ["2023-03-20 00:00:00", "2023-04-16 23:59:59"]},
    {"column": "sentiment", "equals": "negative", "except_charts": ["sentiment"]},
)

# Angry and sad posts by authors with at least 100 followers. The trend chart keeps all emotions for comparison.
NEGATIVE_POPULAR_AUTHOR_FILTERS = (
    {"column": "search_query", "one_of": ["movie", "Kel"]},
    {"column": "created_at", "between": ["2023-03-20 00:00:00", None]},
    {"column": "followers_count", "between": [100, None], "dataset": "users"},
    {"column": "emotion", "one_of": ["anger", "sadness"], "except_charts": ["hourly"]},
)

DEFAULT_CHARTS = {
    "engagement": {
        "dataset": "tweets",
        "filters": [{"column": "language", "equals": "en"}],
        "grain": "week",
        "dimensions": ["search_query", "sentiment"],
        "metrics": {
            "records": ["count", "*"],
            "authors": ["count_distinct", "user_id"],
            "likes": ["sum", "like_count"],
            "mean_retweets": ["mean", "retweet_count"],
        },
    },
    "topics": {
        "dataset": "tweets",
        "filters": [{"column": "like_count", "between": [1, 1000]}],
        "grain": "month",
        "dimensions": ["topic"],
        "metrics": {
            "records": ["count", "*"],
            "median_likes": ["median", "like_count"],
        },
    },
    "audience": {
        "dataset": "users",
        "metrics": {
            "min_followers": ["min", "followers_count"],
            "max_followers": ["max", "followers_count"],
        },
    },
    "tags": {
        "dataset": "tagged_posts",
        "filters": [{"column": "emotion", "one_of": ["anger", "joy"]}],
        "grain": "day",
        "dimensions": ["tag", "emotion"],
        "metrics": {"records": ["count", "*"]},
    },
}
TAGGED_POSTS = """
    SELECT tweet_id, created_at, emotion, tag
    FROM (SELECT DISTINCT tweet_id, created_at, emotion FROM tweets)
    JOIN (SELECT DISTINCT tweet_id, tag FROM hashtags WHERE tag <> '') USING (tweet_id)
"""

LINKED_SITES = """
    SELECT DISTINCT search_query, host, tweet_id, sentiment
    FROM (SELECT DISTINCT search_query, tweet_id, sentiment FROM tweets)
    JOIN (SELECT DISTINCT tweet_id, substring_index(display_url, '/', 1) AS host FROM urls) USING (tweet_id)
    WHERE host <> ''
"""
SENTIMENT_BY_SITE = """
    SELECT search_query, host,
           count(DISTINCT tweet_id) AS posts,
           count_if(sentiment = 'positive') AS positive_posts,
           count_if(sentiment = 'negative') AS negative_posts
    FROM linked_sites
    GROUP BY search_query, host
"""


def records_overview(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Return the record and post counts with the earliest and latest timestamps."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "records_overview"
    )
    return records.compute_overview(star["tweets"])


def records_timeline(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Count records per day and per hour."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "records_timeline"
    )
    return records.compute_timeline(star["tweets"])


def sentiment_overview(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Count positive, neutral and negative records and compute their mean score, from -1 to 1."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "sentiment_overview"
    )
    return records.compute_sentiment_totals(star["tweets"])


def label_counts(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Count records per sentiment, emotion, topic and entity."""
    star = filter_star_for_chart(read_star(spark, data_dir), filters, "label_counts")
    return records.compute_label_totals(star["tweets"])


def label_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    tasks: Sequence[str] = TREND_TASKS,
    filters: FilterSettings = (),
) -> DataFrame:
    """Count records per sentiment and per emotion at daily and hourly grain."""
    star = filter_star_for_chart(read_star(spark, data_dir), filters, "label_timeline")
    return records.label_timeline(star["tweets"], tasks)


def label_daily_rhythm(
    spark: SparkSession,
    data_dir: str,
    *,
    tasks: Sequence[str] = TREND_TASKS,
    filters: FilterSettings = (),
) -> DataFrame:
    """Return record counts and shares per sentiment and per emotion by hour of day."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "label_daily_rhythm"
    )
    return records.count_labels_by_hour_of_day(star["tweets"], tasks)


def label_cube(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Build a cube of exact record, post and author counts over search query, sentiment, emotion and topic."""
    star = filter_star_for_chart(read_star(spark, data_dir), filters, "label_cube")
    return records.cube(
        star["tweets"], ["search_query", "sentiment", "emotion", "topic"]
    )


def dominant_sentiment(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Return each author's most frequent sentiment and its share of their records."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "dominant_sentiment"
    )
    return people.dominant_sentiment(star["tweets"])


def user_stats_by_sentiment(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Average authors' follower, following, post and listed counts by dominant sentiment."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "user_stats_by_sentiment"
    )
    return people.compute_profile_means(star["tweets"], star["users"])


def top_users(
    spark: SparkSession, data_dir: str, *, limit: int = 20, filters: FilterSettings = ()
) -> DataFrame:
    """Return the most followed authors per search, with their profiles and their post and like counts for it."""
    star = filter_star_for_chart(read_star(spark, data_dir), filters, "top_users")
    return people.get_top_authors(star["tweets"], star["users"], limit)


def top_posts(
    spark: SparkSession, data_dir: str, *, limit: int = 20, filters: FilterSettings = ()
) -> DataFrame:
    """Return the most liked posts per search, each deduplicated to its record with the highest counts."""
    star = filter_star_for_chart(read_star(spark, data_dir), filters, "top_posts")
    return people.top_posts(star["tweets"], limit)


def word_clouds(
    spark: SparkSession, data_dir: str, *, limit: int = 50, filters: FilterSettings = ()
) -> DataFrame:
    """Return the most frequent hashtags and links."""
    star = filter_star_for_chart(read_star(spark, data_dir), filters, "word_clouds")
    return content.word_clouds(star["hashtags"], star["urls"], limit)


def annotation_sunbursts(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Count annotations by type and name, and contexts by domain and entity, with subtotals and shares."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "annotation_sunbursts"
    )
    return content.build_sunbursts(star["annotations"], star["context_annotations"])


def post_detail(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Return one denormalized row per post with its author profile, mentions, hashtags, links and annotations."""
    star = filter_star_for_chart(read_star(spark, data_dir), filters, "post_detail")
    return content.denormalize_posts(star)


def filtered_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    charts: Sequence[str] = ("sentiment", "emotion", "day", "hashtags"),
    filters: FilterSettings = NEGATIVE_MONTH_FILTERS,
) -> DataFrame:
    """Compute several count charts, applying each side-panel filter only to the charts in its scope."""
    return compute_filtered_charts(
        read_star(spark, data_dir), charts, parse_filters(filters)
    )


def side_filters_all_views(
    spark: SparkSession,
    data_dir: str,
    *,
    charts: Sequence[str] = tuple(panel.CHARTS),
    filters: FilterSettings = NEGATIVE_POPULAR_AUTHOR_FILTERS,
) -> DataFrame:
    """Compute the hourly trend, user statistics, top-N tables, interaction graph and sunbursts with shared filters."""
    return panel.compute_panel_points(
        read_star(spark, data_dir), charts, parse_filters(filters)
    )


def custom_charts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    charts: Mapping[str, Mapping[str, Any]] | None = None,
    datasets: Mapping[str, str] | None = None,
    run: Sequence[str] | None = None,
) -> DataFrame:
    """Save charts defined by dataset, dimensions, time grain, metrics and filters, and compute them by name.

    ``charts`` maps chart names to :class:`postloom.dashboard.charts.Chart` fields, and ``datasets`` maps virtual
    dataset names to SQL. ``run`` lists the charts to compute and defaults to all charts saved in ``out_dir``. If no
    charts are provided or already saved, the four default charts are saved.
    """
    root = resolve_output_folder(spark, "charts", out_dir)
    library = ChartLibrary(
        _workbench(spark, data_dir, root), Folder(spark, f"{root}/definitions")
    )
    if not charts and not library.charts:
        charts, datasets = DEFAULT_CHARTS, {
            "tagged_posts": TAGGED_POSTS,
            **(datasets or {}),
        }
    if charts or datasets:
        library.save(
            {name: Chart(**fields) for name, fields in (charts or {}).items()},
            datasets or {},
        )
    points = union_all(map(library.run, run or library.charts))
    return points.select(*points.drop("metric", "value").columns, "metric", "value")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored points of all sixteen charts and return each chart's point and record counts."""
    return refresh_charts(
        read_star(spark, data_dir),
        get_chart_store(spark, resolve_output_folder(spark, "dashboard", out_dir)),
    )


def sql_virtual_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    datasets: Mapping[str, str] | None = None,
    sql: str = SENTIMENT_BY_SITE,
) -> DataFrame:
    """Save SQL queries as virtual datasets and query them. The default query reports sentiment per linked site.

    The tables are named ``tweets``, ``users``, ``mentions``, ``hashtags``, ``urls``, ``annotations`` and
    ``context_annotations``.
    """
    workbench = _workbench(
        spark, data_dir, resolve_output_folder(spark, "workbench", out_dir)
    )
    for name, definition in (
        {"linked_sites": LINKED_SITES} if datasets is None else datasets
    ).items():
        workbench.save(name, definition)
    return workbench.query(sql)


def _workbench(spark: SparkSession, data_dir: str, location: str) -> Workbench:
    workbench = Workbench(Database(spark, location))
    for name in list_star_tables(spark, data_dir):
        workbench.attach(name, table_path(data_dir, f"wh_{name}"), STAR_SCHEMAS[name])
    return workbench

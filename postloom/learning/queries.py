"""Machine learning jobs over the warehouse tables in a data folder.

Text classifiers are saved to ``<out_dir>/<task>``. Any labelling job can load one as ``learned:<out_dir>/<task>``.
They are trained on all labelled posts, or on a random sample of ``max_examples`` if there are more.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.cleaning import api
from postloom.cleaning.profiles import get_latest_profiles
from postloom.functions.scores import explode_label_scores, log_total
from postloom.functions.times import from_epoch_hour, to_epoch_hour
from postloom.labelling.labeller import Labeller
from postloom.labelling.registry import load_labeller, save_model
from postloom.learning import forecast, segments, text_models, themes
from postloom.learning.text_models import MAX_EXAMPLES
from postloom.operators.actions import run_concurrently
from postloom.operators.bounded import create_local_df
from postloom.operators.joins import anti_join
from postloom.operators.lineage import materialize, materialize_with_metrics
from postloom.operators.ranking import min_row_per_key, top_n_per_group
from postloom.sources.folders import resolve_output_folder
from postloom.sources.inputs import read_table
from postloom.sources.schemas import (
    DOUBLE,
    INT,
    STRING,
    LABEL_TASKS,
    USER_COUNTS,
    fields,
    record,
)

HOLDOUT_START_DATE = "2023-04-20"


def learn_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hold_out_from: str = HOLDOUT_START_DATE,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train and save a sentiment classifier on older posts, and return holdout predictions with confidence scores."""
    train_df, holdout_df = _split_by_time(
        _read_english_posts(spark, data_dir), "sentiment", hold_out_from
    )
    labeller = _train_and_reload(train_df, ["sentiment"], out_dir, max_examples)
    if labeller is None:
        return create_local_df(
            spark, record(fields("tweet_id actual predicted"), confidence=DOUBLE)
        )
    scores = F.col("scores.sentiment")
    return labeller.with_scores(holdout_df).select(
        "tweet_id",
        "actual",
        F.col("sentiment").alias("predicted"),
        F.exp(F.array_max(scores) - log_total(scores)).alias("confidence"),
    )


def learn_topic_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    hold_out_from: str = HOLDOUT_START_DATE,
    limit: int = 3,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train and save a topic classifier on older posts, and return the top ``limit`` topics per holdout post."""
    train_df, holdout_df = _split_by_time(
        _read_english_posts(spark, data_dir), "topic", hold_out_from
    )
    labeller = _train_and_reload(train_df, ["topic"], out_dir, max_examples)
    if labeller is None:
        return create_local_df(
            spark,
            record(
                tweet_id=STRING,
                rank=INT,
                actual=STRING,
                topic=STRING,
                probability=DOUBLE,
            ),
        )
    scores = F.col("scores.topic")
    scored = labeller.with_scores(holdout_df).withColumn("log_total", log_total(scores))
    topics = scored.select(
        "*", explode_label_scores(scores, labeller.classifiers["topic"].labels)
    ).selectExpr(
        "tweet_id",
        "actual",
        "label AS topic",
        "exp(score - log_total) AS probability",
        "score",
    )
    return top_n_per_group(
        topics, ["tweet_id"], [F.desc("score"), "topic"], limit
    ).drop("score")


def learn_and_label_new_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train all four classifiers on the warehouse, save them, and label the raw API posts with the saved models.

    The posts to be labelled are excluded from the training set.
    """
    new_posts = api.extract_post_texts(read_table(spark, data_dir, "raw_api_pages"))
    examples = anti_join(_read_english_posts(spark, data_dir), new_posts, ["tweet_id"])
    labeller = _train_and_reload(examples, LABEL_TASKS, out_dir, max_examples)
    if labeller is None:
        return create_local_df(
            spark, record(dict.fromkeys(("tweet_id", *LABEL_TASKS), STRING))
        )
    return labeller.label(new_posts).drop("text")


def classifier_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    tasks: Sequence[str] = ("emotion", "entity"),
    folds: int = 3,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Cross-validate classifiers before deployment and report precision and recall per label."""
    examples = _get_earliest_records(_read_english_posts(spark, data_dir), tasks)
    return text_models.evaluate_by_label(
        text_models.cross_predict(examples, tasks, folds, max_examples)
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, *, week_from: str = "2023-04-24"
) -> DataFrame:
    """Forecast one week of hourly record counts per search query from earlier data, alongside the actual counts."""
    start_hour = to_epoch_hour(F.lit(week_from).cast("timestamp_ntz"))
    grouped = read_table(spark, data_dir, "wh_tweets").groupBy(
        "search_query", to_epoch_hour(F.col("created_at"))
    )
    hourly_counts = materialize(grouped.count().toDF("search_query", "hour", "records"))
    joined = forecast.forecast_next_week(hourly_counts, start_hour).join(
        hourly_counts, ["search_query", "hour"], "left"
    )
    return joined.select(
        "search_query",
        from_epoch_hour(F.col("hour")).alias("hour_start"),
        F.zeroifnull("records").alias("actual"),
        "forecast",
    )


def author_segments(spark: SparkSession, data_dir: str, *, kinds: int = 5) -> DataFrame:
    """Cluster users into ``kinds`` segments by profile statistics, to compare sentiment across account sizes."""
    profiles = get_latest_profiles(
        read_table(spark, data_dir, "wh_users").select("user_id", *USER_COUNTS)
    )
    return segments.segment(profiles, USER_COUNTS, kinds)


def topic_discovery(
    spark: SparkSession, data_dir: str, *, words_per_theme: int = 10
) -> DataFrame:
    """Discover themes per search query from text alone, and report their top words, post counts and sentiment.

    Each language is processed separately, since words would otherwise cluster by language. Theme 0 holds the
    unassigned posts.
    """
    return themes.build_theme_report(
        read_table(spark, data_dir, "wh_tweets"),
        ["search_query", "language"],
        words_per_theme,
    )


def search_themes(
    spark: SparkSession, data_dir: str, *, words_per_theme: int = 10
) -> DataFrame:
    """Discover themes per search query in ``themed_posts``, the labelled posts stored outside the warehouse."""
    return themes.build_theme_report(
        read_table(spark, data_dir, "themed_posts"), ["search_query"], words_per_theme
    )


def _read_english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_tweets").filter(
        F.col("language") == api.LANGUAGE
    )


def _get_earliest_records(records: DataFrame, tasks: Sequence[str]) -> DataFrame:
    """Deduplicate by ``tweet_id``, keeping the earliest record."""
    return min_row_per_key(
        records.select("tweet_id", "created_at", "text", *tasks), ["tweet_id"]
    )


def _split_by_time(
    records: DataFrame, task: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split into training posts, first seen before ``cutoff``, and holdout posts with the label renamed to ``actual``."""
    is_train = F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")
    holdout_df = anti_join(
        records.filter(~is_train), records.filter(is_train), ["tweet_id"]
    )
    return _get_earliest_records(
        records.filter(is_train), [task]
    ), _get_earliest_records(holdout_df, [task]).withColumnRenamed(task, "actual")


def _train_and_reload(
    examples: DataFrame, tasks: Sequence[str], out_dir: str | None, max_examples: int
) -> Labeller | None:
    """Train and save a model per task, then reload by name as a downstream job would. Return None if no examples."""
    spark = examples.sparkSession
    weights, metrics = materialize_with_metrics(
        text_models.train(examples, tasks, max_examples)
    )
    if not metrics["rows"]:
        return None
    model_dir = resolve_output_folder(spark, "models", out_dir)
    model_names = run_concurrently(
        spark,
        lambda task: save_model(
            weights.filter(F.col("task") == task), f"{model_dir}/{task}"
        ),
        tasks,
    )
    return load_labeller(spark, model_names)

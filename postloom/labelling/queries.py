"""Jobs that label the posts in a data directory.

``models`` maps a task to the name of its classifier (see :mod:`postloom.labelling.registry`). Other tasks
default to the directory's lexicon, whose input is truncated to ``lexicon_chars`` code points (``None`` disables
truncation). Named models always receive the full text.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.cleaning import api, dataset
from postloom.functions.scores import explode_label_scores
from postloom.labelling import lexicon, runs
from postloom.labelling.registry import (
    LEXICON_CHARS,
    Models,
    build_labeller,
    load_labeller,
)
from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize
from postloom.operators.partitions import repartition_evenly
from postloom.operators.ranking import min_row_per_key
from postloom.sources.folders import resolve_output_folder
from postloom.sources.inputs import read_table
from postloom.sources.schemas import LABEL_TASKS
from postloom.sources.snapshots import publish_snapshot

log = logging.getLogger(__name__)


def label_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    models: Models = None,
    lexicon_chars: int | None = LEXICON_CHARS,
) -> DataFrame:
    """Label every row of the export for all four tasks, flagging texts that exceed a classifier's input limit."""
    labeller = build_labeller(spark, data_dir, models, lexicon_chars)
    labelled_df = labeller.label(
        dataset.flatten(read_table(spark, data_dir, "raw_dataset_rows"))
    )
    snapshot_df, counts = publish_snapshot(
        labelled_df.select(
            "raw_id", "tweet_id", *LABEL_TASKS, labeller.truncated().alias("truncated")
        ),
        resolve_output_folder(spark, "labels", out_dir),
        labelled=F.count("sentiment"),
        truncated=F.count_if("truncated"),
    )
    log.info(
        "Labelled %(labelled)d of %(rows)d rows; %(truncated)d exceeded the classifiers' input",
        counts,
    )
    return snapshot_df


def label_whole_texts(
    spark: SparkSession, data_dir: str, *, models: Models = None
) -> DataFrame:
    """Label every text in the export without truncation, even when using the default lexicon."""
    labeller = build_labeller(spark, data_dir, models)
    posts = dataset.flatten(read_table(spark, data_dir, "raw_dataset_rows")).filter(
        "text IS NOT NULL"
    )
    return labeller.label(posts).select("raw_id", "tweet_id", *LABEL_TASKS)


def label_tasks_merged(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    models: Models = None,
    lexicon_chars: int | None = LEXICON_CHARS,
) -> DataFrame:
    """Label the English API posts as four separately stored tasks, then merge the labels and score margins.

    To resume after a failure, rerun with the same ``out_dir``; completed tasks are skipped.
    """
    labeller = build_labeller(spark, data_dir, models, lexicon_chars)
    run = runs.TaskRun(
        spark, resolve_output_folder(spark, "label_tasks", out_dir), labeller
    )
    log.info(
        "Ran tasks: %s",
        run.run(api.extract_post_texts(read_table(spark, data_dir, "raw_api_pages"))),
    )
    return run.merged().select(
        "tweet_id",
        *LABEL_TASKS,
        *(F.col(f"{task}_margin").cast("long") for task in LABEL_TASKS),
    )


def label_new_posts_only(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    models: Models = None,
    lexicon_chars: int | None = LEXICON_CHARS,
) -> DataFrame:
    """Label the English API posts, classifying only those that were edited or are not yet in the warehouse."""
    labels, counts = runs.label_incrementally(
        api.extract_post_texts(read_table(spark, data_dir, "raw_api_pages")),
        read_table(spark, data_dir, "wh_tweets"),
        build_labeller(spark, data_dir, models, lexicon_chars),
    )
    snapshot_df, _ = publish_snapshot(
        labels, resolve_output_folder(spark, "new_labels", out_dir)
    )
    log.info(
        "Reused the labels of %(reused)d posts and classified %(classified)d", counts
    )
    return snapshot_df


def relabel_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    models: Models = None,
    lexicon_chars: int | None = LEXICON_CHARS,
) -> DataFrame:
    """Relabel and save the warehouse posts, and return the count and share of each label transition.

    The old labels are kept in the ``previous`` column so that a model change can be audited or rolled back.
    """
    posts = read_table(spark, data_dir, "wh_tweets").withColumn(
        "previous", F.struct(*LABEL_TASKS)
    )
    relabelled_df = build_labeller(spark, data_dir, models, lexicon_chars).label(posts)
    snapshot_df, _ = publish_snapshot(
        relabelled_df, resolve_output_folder(spark, "relabelled", out_dir)
    )

    stack_args = ", ".join(f"'{task}', previous.{task}, {task}" for task in LABEL_TASKS)
    transitions = snapshot_df.selectExpr(
        f"stack({len(LABEL_TASKS)}, {stack_args}) AS (task, old_label, new_label)"
    )
    transition_counts = transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("records")
    )
    old_label_window = Window.partitionBy("task", "old_label")
    return transition_counts.withColumn(
        "share", F.col("records") / F.sum("records").over(old_label_window)
    )


def pretrained_model_labels(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Label posts from both sources with the four neural models in ``model_dir``, one subdirectory per task.

    Inference costs far more than a shuffle, so texts are deduplicated and repartitioned evenly across all cores.
    Each distinct text is then classified once, without truncation.
    """
    labeller = load_labeller(
        spark, {task: f"onnx:{model_dir}/{task}" for task in LABEL_TASKS}
    )
    api_posts = api.extract_post_snapshots(read_table(spark, data_dir, "raw_api_pages"))
    export_posts = dataset.flatten(read_table(spark, data_dir, "raw_dataset_rows"))
    posts = materialize(
        api_posts.select("source", "tweet_id", "text")
        .union(export_posts.select(F.lit(dataset.SOURCE), "tweet_id", "text"))
        .dropna()
        .distinct()
    )
    labels = labeller.label(repartition_evenly(posts.select("text").distinct()))
    return skew_join(posts, labels, ["text"]).select(
        "source", "tweet_id", "text", *LABEL_TASKS
    )


def lexicon_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a lexicon-based sentiment score for every text in the export, and derive a label from its sign."""
    posts = dataset.flatten(read_table(spark, data_dir, "raw_dataset_rows")).filter(
        "text IS NOT NULL"
    )
    return lexicon.polarity(
        posts, read_table(spark, data_dir, "label_lexicon"), ["raw_id", "tweet_id"]
    )


def multi_topic_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score_ratio: float = 0.5,
    lexicon_chars: int | None = LEXICON_CHARS,
) -> DataFrame:
    """Return ranked topics for each warehouse post.

    The top topic is always included. Others need a positive score of at least ``min_score_ratio`` times the top score.
    """
    labeller = build_labeller(
        spark, data_dir, lexicon_chars=lexicon_chars, tasks=["topic"]
    )
    scored_df = labeller.with_scores(_read_warehouse_texts(spark, data_dir))
    scores = F.col("scores.topic")
    score = F.col("score")
    topics = scored_df.withColumn("best_score", F.array_max(scores)).select(
        "tweet_id",
        "topic",
        "best_score",
        explode_label_scores(scores, labeller.classifiers["topic"].labels),
    )
    meets_threshold = (score > 0) & (score >= F.col("best_score") * min_score_ratio)
    selected_topics = topics.filter(
        (F.col("label") == F.col("topic")) | meets_threshold
    ).select("tweet_id", F.col("label").alias("topic"), score.cast("long"))
    rank_window = Window.partitionBy("tweet_id").orderBy(score.desc(), "topic")
    return selected_topics.withColumn("rank", F.row_number().over(rank_window))


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named entities in each warehouse post, with their types and character offsets."""
    return lexicon.locate_entities(
        _read_warehouse_texts(spark, data_dir),
        read_table(spark, data_dir, "label_lexicon"),
    )


def sampled_sentiment_share(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = 2000,
    models: Models = None,
    lexicon_chars: int | None = LEXICON_CHARS,
) -> DataFrame:
    """Estimate sentiment shares per collection from a reproducible random sample, without labelling every post."""
    flattened_df = dataset.flatten(read_table(spark, data_dir, "raw_dataset_rows"))
    posts = flattened_df.select("collection_name", "tweet_id", "text").dropna()
    labeller = build_labeller(spark, data_dir, models, lexicon_chars, ["sentiment"])
    return runs.estimate_label_shares(
        posts, "collection_name", labeller, "sentiment", sample_size
    )


def _read_warehouse_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one text per post, keeping the lexicographically smallest if there are several versions."""
    return min_row_per_key(
        read_table(spark, data_dir, "wh_tweets").select("tweet_id", "text"),
        ["tweet_id"],
    )

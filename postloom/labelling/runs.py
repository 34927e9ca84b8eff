"""Reduce the cost of labelling, the most expensive stage, with resumable tasks, label reuse and sampling."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.scores import top_score_margin
from postloom.labelling.labeller import Labeller
from postloom.operators.actions import run_concurrently
from postloom.operators.bounded import broadcast_if_small
from postloom.operators.joins import skew_join, union_all
from postloom.operators.lineage import materialize, materialize_with_metrics
from postloom.operators.ranking import min_row_per_key, top_n_per_group
from postloom.sources.schemas import DOUBLE, STRING, fields, record
from postloom.sources.snapshots import SnapshotTable

_HASH_BUCKETS = 1 << 52
_OVERSAMPLE_MARGIN = 100


@dataclass(frozen=True)
class TaskRun:
    """A resumable labelling run that stores each task's results under ``path``. Reruns skip completed tasks."""

    spark: SparkSession
    path: str
    labeller: Labeller

    def _results(self, task: str) -> SnapshotTable:
        schema = record({"tweet_id": STRING, task: STRING, f"{task}_margin": DOUBLE})
        return SnapshotTable(self.spark, f"{self.path}/tasks/{task}", schema)

    def unfinished(self) -> list[str]:
        return [
            task
            for task in self.labeller.classifiers
            if not self._results(task).exists()
        ]

    def run(self, posts: DataFrame) -> list[str]:
        """Run the unfinished tasks concurrently and return their names.

        The first call snapshots the posts (one per ``tweet_id``) so that retried tasks use the same input.
        """
        input_snapshot = SnapshotTable(
            self.spark, f"{self.path}/posts", record(fields("tweet_id text"))
        )
        if not input_snapshot.exists():
            input_snapshot.replace(posts)

        def run_task(task: str) -> None:
            scored_df = self.labeller.only(task).with_scores(input_snapshot.read())
            self._results(task).replace(
                scored_df.withColumn(
                    f"{task}_margin", top_score_margin(F.col("scores")[task])
                )
            )

        return list(run_concurrently(self.spark, run_task, self.unfinished()))

    def merged(self) -> DataFrame:
        """Return one row per post with each task's label and its margin over the second-highest score."""
        if unfinished := self.unfinished():
            raise RuntimeError(
                f"Cannot merge before these tasks have finished: {', '.join(unfinished)}"
            )
        results = union_all(
            self._results(task).read() for task in self.labeller.classifiers
        )
        return results.groupBy("tweet_id").agg(
            *(F.max(name).alias(name) for name in results.columns[1:])
        )


def label_incrementally(
    posts: DataFrame, labelled_df: DataFrame, labeller: Labeller
) -> tuple[DataFrame, dict[str, int]]:
    """Label posts (one per ``tweet_id``), reusing labels from ``labelled_df`` rows with the same ID and text.

    Returns the labels with a ``reused`` flag, and the counts of reused and classified posts. The join uses a
    text digest to avoid shuffling the texts of the large labelled table.
    """
    tasks = list(labeller.classifiers)
    join_keys = ["tweet_id", "digest"]
    digest = F.unhex(F.sha2("text", 256))
    existing_df = min_row_per_key(
        labelled_df.withColumn("digest", digest).select(*join_keys, *tasks), join_keys
    )
    joined_df = skew_join(
        posts.withColumn("digest", digest),
        existing_df.withColumn("reused", F.lit(True)),
        join_keys,
        "left",
    )
    joined_df, counts = materialize_with_metrics(
        joined_df.drop("digest").fillna(False), reused=F.count_if("reused")
    )
    result = joined_df.filter("reused").unionByName(
        labeller.label(joined_df.filter("NOT reused"))
    )
    report = {
        "reused": counts["reused"],
        "classified": counts["rows"] - counts["reused"],
    }
    return result.select("tweet_id", *tasks, "reused"), report


def sample_per_group(
    df: DataFrame, group_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of ``size`` rows per group, with the group's ``population`` count.

    Expects distinct rows, and selects those with the lowest seeded hashes. Each group is prefiltered to about
    twice the sample size before sorting, so a large group is never shuffled whole into one task. The probability
    that the prefilter leaves too few rows is below 1e-40.
    """
    group_counts = broadcast_if_small(
        df.groupBy(group_col).agg(F.count("*").alias("population"))
    )
    hashed_df = df.withColumn(
        "lot",
        F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_BUCKETS))
        / _HASH_BUCKETS,
    )
    candidates = skew_join(hashed_df, group_counts, [group_col]).filter(
        F.col("lot") * F.col("population") < 2 * size + _OVERSAMPLE_MARGIN
    )
    return top_n_per_group(candidates, [group_col], ["lot", *df.columns], size).drop(
        "lot", "rank"
    )


def estimate_label_shares(
    posts: DataFrame, group_col: str, labeller: Labeller, task: str, size: int
) -> DataFrame:
    """Estimate the share of each of a task's labels per group from a sample of distinct posts."""
    labels = labeller.classifiers[task].labels
    sample = labeller.only(task).label(
        sample_per_group(materialize(posts.distinct()), group_col, size)
    )
    counts = F.map_from_arrays(
        F.lit(list(labels)),
        F.array(*(F.count_if(F.col(task) == label) for label in labels)),
    )
    group_stats = sample.groupBy(group_col, "population").agg(
        F.count("*").alias("sampled"), counts.alias("hits")
    )
    label_counts = group_stats.select(
        group_col, F.explode("hits").alias(task, "count"), "population", "sampled"
    )
    return label_counts.withColumn("share", F.col("count") / F.col("sampled")).drop(
        "count"
    )

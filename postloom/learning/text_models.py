"""Train and evaluate naive Bayes text classifiers.

Training only needs token counts, so one pass over the texts covers every task and fold. The result is a table of
word weights, which :mod:`postloom.labelling.lexicon` applies like any other lexicon.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.text import words
from postloom.labelling.labeller import Labeller
from postloom.labelling.lexicon import build_lexicon_classifiers
from postloom.operators.bounded import broadcast_if_small
from postloom.operators.joins import union_all
from postloom.operators.lineage import materialize, materialize_with_metrics

# A model must fit in memory on every executor, so larger training sets are randomly downsampled to this size.
MAX_EXAMPLES = 500_000
MIN_EXAMPLES_PER_WORD = 2
# Feature selection: keep a word if its chi-square against the labels exceeds this multiple of its degrees of freedom.
NOISE_LEVEL = 1.5
MIN_SMOOTHING = 2.0

_HASH_BUCKETS = 1 << 52


def count_words(
    examples: DataFrame, tasks: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count the ``examples`` containing each ``token``, per ``task`` and ``label``. The empty token holds the total.

    Examples are deduplicated first; otherwise one viral text would bias all its words toward its label.
    """
    tokens = F.array_append(F.array_distinct(words(F.col("text"))), "")
    return (
        examples.select("text", *tasks, *group_cols)
        .distinct()
        .withColumn("token", F.explode(tokens))
        .unpivot(["token", *group_cols], list(tasks), "task", "label")
        .groupBy(*group_cols, "task", "label", "token")
        .agg(F.count("*").alias("examples"))
    )


def weights_from_counts(counts: DataFrame) -> DataFrame:
    """Convert the output of :func:`count_words` to log-odds weights, with each label's log prior as its intercept.

    Most words in a short post are uninformative, and their sampling noise outweighs the few predictive ones.
    Each word's counts are therefore smoothed toward the overall label distribution, more strongly the closer its
    chi-square is to the noise threshold. Words that do not exceed the threshold are dropped.
    """
    counts = materialize(counts)
    task_window = Window.partitionBy("task")
    label_shares = broadcast_if_small(
        counts.groupBy("task", "label")
        .agg(F.sum("examples").alias("mass"))
        .select(
            "task",
            "label",
            (F.col("mass") / F.sum("mass").over(task_window)).alias("share"),
            (F.count("*").over(task_window) - 1).alias("freedom"),
        )
    )
    total = F.col("total")
    share = F.col("share")
    dof = F.col("freedom")
    observed = F.zeroifnull(F.try_element_at("by_label", F.col("label")))
    chi_square = F.sum((observed - total * share) ** 2 / (total * share)).over(
        Window.partitionBy("task", "token")
    )
    smoothing = MIN_SMOOTHING + total * dof / F.col("signal")
    word_weights = (
        counts.filter("token <> ''")
        .groupBy("task", "token")
        .agg(
            F.sum("examples").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("label", "examples"))).alias(
                "by_label"
            ),
        )
        .filter(total >= MIN_EXAMPLES_PER_WORD)
        .join(label_shares, "task")
        .withColumn("signal", chi_square - NOISE_LEVEL * dof)
        .filter("signal > 0")
        .select(
            "task",
            "label",
            "token",
            F.log((observed / share + smoothing) / (total + smoothing)).alias("weight"),
        )
    )
    priors = counts.filter("token = ''").select(
        "task", "label", "token", F.log("examples").alias("weight")
    )
    return word_weights.union(priors)


def _sample(examples: DataFrame, row_count: int, max_examples: int) -> DataFrame:
    """Downsample to about ``max_examples`` rows by text hash, keeping all rows if ``row_count`` is within the limit."""
    return examples.filter(
        F.pmod(F.xxhash64(F.lit("sample"), "text"), _HASH_BUCKETS)
        / _HASH_BUCKETS
        * row_count
        < max_examples
    )


def train(
    examples: DataFrame, tasks: Sequence[str], max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Fit word weights that predict each label column in ``tasks`` from ``text``."""
    examples, metrics = materialize_with_metrics(examples.select("text", *tasks))
    return weights_from_counts(
        count_words(_sample(examples, metrics["rows"], max_examples), tasks)
    )


def cross_predict(
    examples: DataFrame,
    tasks: Sequence[str],
    num_folds: int,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``task``, ``actual`` and the out-of-fold prediction (``guess``) for every example.

    Folds are assigned by text hash, so duplicate texts cannot leak from the training set into the test set.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(num_folds)).cast("int").alias("fold")
    with_folds, metrics = materialize_with_metrics(
        examples.select("text", *tasks, fold).sortWithinPartitions("fold")
    )
    train_counts = (
        count_words(_sample(with_folds, metrics["rows"], max_examples), tasks, "fold")
        .withColumn(
            "held_out",
            F.explode(
                F.array_remove(
                    F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("fold")
                )
            ),
        )
        .groupBy(
            F.concat_ws("_without_", "task", "held_out").alias("task"), "label", "token"
        )
        .agg(F.sum("examples").alias("examples"))
    )
    models = build_lexicon_classifiers(weights_from_counts(train_counts))

    def predict_fold(test_fold: int) -> DataFrame:
        model_names = {task: f"{task}_without_{test_fold}" for task in tasks}
        fold_models = {
            name: models[name] for name in model_names.values() if name in models
        }
        test_df = with_folds.filter(F.col("fold") == test_fold)
        stack_args = ", ".join(
            f"'{task}', {task}, {model_names[task] if fold_models else 'string(NULL)'}"
            for task in tasks
        )
        labelled = Labeller(fold_models).label(test_df) if fold_models else test_df
        return labelled.selectExpr(
            f"stack({len(tasks)}, {stack_args}) AS (task, actual, guess)"
        )

    return union_all(map(predict_fold, range(num_folds)))


def evaluate_by_label(predictions: DataFrame) -> DataFrame:
    """Compute support, precision and recall per task and label from ``task``, ``actual`` and ``guess``."""
    confusion_matrix = predictions.groupBy("task", "actual", "guess").count()
    label_counts = confusion_matrix.selectExpr(
        "task",
        """stack(2, actual, count, 0L, if(actual = guess, count, 0L), guess, 0L, count, 0L)
           AS (label, support, predicted, correct)""",
    )
    grouped = label_counts.filter("label IS NOT NULL").groupBy("task", "label")
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("support", "predicted", "correct"))
    ).withColumns(
        {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "support"),
        }
    )

"""Resolve each task's classifier by model name.

A name has the form ``kind:location``:

* ``lexicon:PATH`` is a Parquet table of token weights;
* ``learned:PATH`` is a model saved by :func:`save_model`;
* ``onnx:PATH`` is a directory containing a pre-trained neural model.

To support another kind of model, add an entry to :data:`LOADERS`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postloom.labelling.labeller import Classifier, Labeller
from postloom.labelling.lexicon import build_lexicon_classifiers
from postloom.labelling.neural import OnnxClassifier
from postloom.operators.actions import run_concurrently
from postloom.sources.inputs import table_path
from postloom.sources.schemas import DOUBLE, INPUT_SCHEMAS, LABEL_TASKS, record
from postloom.sources.snapshots import SnapshotTable

# Input limit, in code points, of the models that a data directory's default lexicon substitutes for.
LEXICON_CHARS = 512
LEARNED_WEIGHTS_SCHEMA = record(INPUT_SCHEMAS["label_lexicon"], weight=DOUBLE)

Models = Mapping[str, str] | None
Loader = Callable[[SparkSession, str, Sequence[str]], Mapping[str, Classifier]]


def _load_lexicon(
    spark: SparkSession, path: str, tasks: Sequence[str]
) -> Mapping[str, Classifier]:
    weights = spark.read.schema(INPUT_SCHEMAS["label_lexicon"]).parquet(path)
    return build_lexicon_classifiers(weights.filter(weights.task.isin(*tasks)))


def _load_learned(
    spark: SparkSession, path: str, tasks: Sequence[str]
) -> Mapping[str, Classifier]:
    weights = SnapshotTable(spark, path, LEARNED_WEIGHTS_SCHEMA).read()
    return build_lexicon_classifiers(weights.filter(weights.task.isin(*tasks)))


def _load_onnx(
    spark: SparkSession, path: str, tasks: Sequence[str]
) -> Mapping[str, Classifier]:
    return dict.fromkeys(tasks, OnnxClassifier.from_folder(spark, path))


LOADERS: dict[str, Loader] = {
    "lexicon": _load_lexicon,
    "learned": _load_learned,
    "onnx": _load_onnx,
}


def save_model(weights: DataFrame, path: str) -> str:
    """Publish learned weights as the latest version of the model at ``path`` and return the model's name."""
    SnapshotTable(weights.sparkSession, path, LEARNED_WEIGHTS_SCHEMA).replace(weights)
    return f"learned:{path}"


def load_labeller(spark: SparkSession, models: Mapping[str, str]) -> Labeller:
    """Load a labeller from a mapping of tasks to model names. A model shared by several tasks is loaded once."""

    def load_model(name: str) -> Mapping[str, Classifier]:
        kind, _, location = name.partition(":")
        if kind not in LOADERS:
            raise ValueError(
                f"Unknown kind of model in {name!r}; use one of {sorted(LOADERS)}"
            )
        tasks = [task for task in models if models[task] == name]
        classifiers = LOADERS[kind](spark, location, tasks)
        if missing := [task for task in tasks if task not in classifiers]:
            raise ValueError(f"{name} has no classifier for {', '.join(missing)}")
        return classifiers

    loaded_models = run_concurrently(spark, load_model, set(models.values()))
    return Labeller({task: loaded_models[name][task] for task, name in models.items()})


def build_labeller(
    spark: SparkSession,
    data_dir: str,
    models: Models = None,
    lexicon_chars: int | None = None,
    tasks: Sequence[str] = LABEL_TASKS,
) -> Labeller:
    """Build a labeller that uses the data directory's lexicon for each task not overridden in ``models``.

    ``lexicon_chars`` limits that lexicon's input, in code points. Named models always receive the full text.
    """
    overrides = models or {}
    default_model = f"lexicon:{table_path(data_dir, 'label_lexicon')}"
    if unknown := set(overrides) - set(LABEL_TASKS):
        raise ValueError(
            f"Unknown tasks {sorted(unknown)}; the tasks are {', '.join(LABEL_TASKS)}"
        )
    limits = {
        task: lexicon_chars
        for task in tasks
        if task not in overrides and lexicon_chars is not None
    }
    return replace(
        load_labeller(
            spark, {task: overrides.get(task, default_model) for task in tasks}
        ),
        max_chars=limits,
    )

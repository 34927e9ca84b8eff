import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postloom.labelling import duckdb_sql, queries, registry
from postloom.labelling.labeller import Labeller
from postloom.labelling.neural import OnnxClassifier
from postloom.labelling.runs import TaskRun, label_incrementally, sample_per_group
from postloom.sources.schemas import LABEL_TASKS
from tests.classifiers import (
    FailingClassifier,
    LengthClassifier,
    LoadTrackingClassifier,
)
from tests.odd_tables import LEXICON
from tests.support import api_post, make_export_row, page, rows, run_sql, write_tables


@pytest.fixture
def posts(spark):
    return spark.createDataFrame(
        [("1", "hi"), ("2", "a longer text")], "tweet_id string, text string"
    )


def test_registered_classifier_can_be_selected_by_name(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(
        registry.LOADERS,
        "length",
        lambda spark, path, tasks: dict.fromkeys(tasks, LengthClassifier()),
    )
    raw_rows = [
        make_export_row(1, "a", "1", text="good"),
        make_export_row(2, "a", "2", text="bad " * 250_000),
    ]
    data_dir = write_tables(tmp_path, raw_dataset_rows=raw_rows, label_lexicon=LEXICON)
    result = queries.label_posts(spark, data_dir, models={"topic": "length:"})
    assert rows(result.select("tweet_id", "sentiment", "topic", "truncated")) == [
        ("1", "positive", "short", False),
        ("2", "negative", "long", True),
    ]


@pytest.mark.parametrize(
    ("models", "complaint"),
    [
        ({"topic": "magic:x"}, "Unknown kind"),
        ({"mood": "lexicon:x"}, "Unknown tasks"),
        ({"topic": "learned:x"}, "no classifier"),
    ],
)
def test_rejects_invalid_model_spec(spark, odd_dir, models, complaint):
    with pytest.raises(ValueError, match=complaint):
        registry.build_labeller(spark, odd_dir, models)


@pytest.mark.parametrize(("max_chars", "seen"), [({"size": 512}, 512), ({}, 600)])
def test_max_chars_truncates_classifier_input_but_not_text_column(
    spark, max_chars, seen
):
    texts_df = spark.createDataFrame([("🔥" * 600,)], "text string")
    [scored_row] = (
        Labeller({"size": LengthClassifier()}, max_chars)
        .with_scores(texts_df)
        .collect()
    )
    assert (scored_row.scores["size"][1], len(scored_row.text)) == (seen, 600)


def test_lexicon_chars_truncates_input_only_for_default_lexicon(spark, tmp_path):
    raw_rows = [make_export_row(1, "a", "1", text="good" + " " * 600 + "bad bad")]
    data_dir = write_tables(tmp_path, raw_dataset_rows=raw_rows, label_lexicon=LEXICON)
    model_overrides = {"sentiment": f"lexicon:{data_dir}/label_lexicon.parquet"}
    for options, expected in [
        ({}, ("positive", "joy", True)),
        ({"models": model_overrides}, ("negative", "joy", True)),
        ({"lexicon_chars": None}, ("negative", "anger", False)),
    ]:
        labels_df = queries.label_posts(spark, data_dir, **options)
        assert rows(labels_df.select("sentiment", "emotion", "truncated")) == [expected]


def test_model_is_loaded_once_per_worker(spark):
    texts_df = spark.range(0, 200, 1, 200).selectExpr("'x' AS text")
    loads = rows(
        Labeller({"load": LoadTrackingClassifier()})
        .with_scores(texts_df)
        .select("scores.load")
        .distinct()
    )
    assert len(loads) == len({worker for [(worker, _)] in loads}) < 200


def test_resumed_run_retries_only_failed_task(spark, posts, tmp_path):
    failing_run = TaskRun(
        spark,
        str(tmp_path),
        Labeller({"one": LengthClassifier(), "two": FailingClassifier()}),
    )
    with pytest.raises(Exception, match="out of order"):
        failing_run.run(posts)
    with pytest.raises(RuntimeError, match="finished: two"):
        failing_run.merged()

    resumed_run = TaskRun(
        spark,
        str(tmp_path),
        Labeller({"one": FailingClassifier(), "two": LengthClassifier()}),
    )
    assert resumed_run.run(posts.limit(0)) == ["two"]
    assert rows(resumed_run.merged()) == [
        ("1", "short", 3.0, "short", 3.0),
        ("2", "long", 8.0, "long", 8.0),
    ]


def test_incremental_labelling_skips_inference_for_labelled_posts(posts):
    existing_df = posts.withColumn("mood", F.lit("old"))
    labels_df, counts = label_incrementally(
        posts, existing_df, Labeller({"mood": FailingClassifier()})
    )
    assert rows(labels_df) == [("1", "old", True), ("2", "old", True)]
    assert counts == {"reused": 2, "classified": 0}


def test_relabelling_changes_only_label_columns(spark, odd_dir, tmp_path):
    queries.relabel_warehouse(spark, odd_dir, out_dir=str(tmp_path))
    restored_df = (
        spark.read.parquet(f"{tmp_path}/v*")
        .drop(*LABEL_TASKS)
        .select("*", "previous.*")
        .drop("previous")
    )
    assert rows(restored_df) == rows(run_sql(odd_dir, "FROM wh_tweets"))


def test_sample_per_group_is_exact_size_uniform_and_independent_of_partitioning(spark):
    population_df = spark.range(30_010).withColumn("group", F.col("id") < 30_000)
    sample = rows(sample_per_group(population_df, "group", 2000))
    assert Counter((group, population) for group, _, population in sample) == {
        (True, 30_000): 2000,
        (False, 10): 10,
    }
    bucket_counts = Counter(row_id // 10_000 for group, row_id, _ in sample if group)
    assert all(abs(count - 2000 / 3) < 80 for count in bucket_counts.values())
    assert rows(sample_per_group(population_df.repartition(3), "group", 2000)) == sample


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_sampled_shares_approximate_population_shares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    population_sql = f"""
        WITH posts AS (SELECT DISTINCT collection_name, _airbyte_data.status_id, _airbyte_data.text
                       FROM raw_dataset_rows WHERE _airbyte_data.status_id IS NOT NULL),
        {duckdb_sql.LEXICON_LABELS}
        SELECT collection_name, sentiment FROM posts JOIN text_labels USING (text)"""
    counts = Counter(rows(run_sql(data_dir, population_sql)))
    populations = Counter(collection for collection, _ in counts.elements())
    result = rows(queries.sampled_sentiment_share(spark, data_dir))
    assert len(result) == 3 * len(populations)
    for collection, sentiment, population, sample_size, share in result:
        assert (population, sample_size) == (
            populations[collection],
            min(population, 2000),
        )
        tolerance = 0.05 if sample_size < population else 1e-12
        assert share == pytest.approx(
            counts[collection, sentiment] / population, abs=tolerance
        )


def write_counting_model(model_dir):
    """Write an ONNX model directory whose three logits count the ``[CLS]``, ``up`` and ``down`` tokens per window."""
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")

    def encode_field(field_number, *parts):
        body = b"".join(
            part.encode() if isinstance(part, str) else part for part in parts
        )
        length_varint = (
            [len(body)] if len(body) < 128 else [len(body) & 127 | 128, len(body) >> 7]
        )
        return bytes([field_number << 3 | 2, *length_varint]) + body

    def encode_node(op_type, output, *inputs):
        return encode_field(
            1,
            *(encode_field(1, name) for name in inputs),
            encode_field(2, output),
            encode_field(4, op_type),
        )

    def encode_int64_tensor(name, shape, *values):
        header = b"".join(bytes([8, size]) for size in shape) + b"\x10\x07"
        return encode_field(
            5, header, encode_field(8, name), encode_field(7, bytes(values))
        )

    def encode_value_info(field_number, name):
        return encode_field(
            field_number,
            encode_field(1, name),
            encode_field(2, encode_field(1, b"\x08\x07")),
        )

    graph = encode_field(
        7,
        encode_node("Gather", "rows", "table", "input_ids"),
        encode_node("ReduceSum", "sums", "rows", "axis"),
        encode_node("Squeeze", "logits", "sums", "axis"),
        encode_field(2, "counter"),
        encode_int64_tensor("table", [4, 3], 0, 0, 0, 1, 0, 0, 0, 1, 0, 0, 0, 1),
        encode_int64_tensor("axis", [1], 1),
        encode_value_info(11, "input_ids"),
        encode_value_info(11, "attention_mask"),
        encode_value_info(12, "logits"),
    )
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "[CLS]": 1, "up": 2, "down": 3}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    model_dir.mkdir(parents=True)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(
        b"\x08\x08" + graph + encode_field(8, b"\x10\x11")
    )
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {"2": "down", "0": "flat", "1": "up"}})
    )


def test_onnx_classifier_averages_scores_across_token_windows(spark, tmp_path):
    write_counting_model(tmp_path / "model")
    model = OnnxClassifier.from_folder(
        spark, f"{tmp_path}/model", max_tokens=4, windows_per_call=2
    )
    texts_df = spark.createDataFrame(
        [("up up",), ("up up up down down down",), ("",), (None,)], "text string"
    )
    scored_df = Labeller({"trend": model}).with_scores(texts_df.coalesce(1))
    assert dict(rows(scored_df.select("text", "scores.trend"))) == {
        "up up": [1, 2, 0],
        "up up up down down down": [1, 1.5, 1.5],
        "": [1, 0, 0],
        None: None,
    }


def test_pretrained_models_label_posts_from_both_sources(spark, tmp_path):
    for task in LABEL_TASKS:
        write_counting_model(tmp_path / "models" / task)
    data_dir = write_tables(
        tmp_path,
        raw_api_pages=[
            page(
                1, [api_post("1", "up up"), api_post("1", "up up"), api_post("2", None)]
            )
        ],
        raw_dataset_rows=[
            make_export_row(1, "a", "3", text="up up"),
            make_export_row(2, "a", "4", text="down down"),
        ],
    )
    result = queries.pretrained_model_labels(
        spark, data_dir, model_dir=f"{tmp_path}/models"
    )
    assert rows(result.select("tweet_id", "source", "sentiment", "entity")) == [
        ("1", "twitter", "up", "up"),
        ("3", "dataset", "up", "up"),
        ("4", "dataset", "down", "down"),
    ]

"""Evaluate trained models on held-out data."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from postloom.labelling import queries as labelling
from postloom.learning import queries
from postloom.sources.schemas import LABEL_TASKS, USER_COUNTS
from tests.odd_tables import LEXICON
from tests.support import (
    make_export_row,
    read_records,
    rows,
    tweet,
    run_with_disk_io,
    write_tables,
)

SPLIT_DATE = datetime(2023, 4, 25)


@pytest.fixture(params=["sample", "large"])
def realistic_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def accuracy_gain_over_baseline(
    num_correct: int, actual: list[str], guesses: int = 1
) -> float:
    """Return the accuracy gain over a baseline that always predicts the ``guesses`` most frequent labels."""
    return (
        num_correct - sum(count for _, count in Counter(actual).most_common(guesses))
    ) / len(actual)


def test_sentiment_beats_majority_class_baseline(spark, realistic_dir):
    result = rows(queries.learn_sentiment(spark, realistic_dir))
    assert (
        accuracy_gain_over_baseline(
            sum(actual == predicted for _, actual, predicted, _ in result),
            [row[1] for row in result],
        )
        > 0.35
    )
    assert all(0 <= confidence <= 1 for *_, confidence in result)


def test_topic_ranking_beats_most_frequent_topics_baseline(spark, realistic_dir):
    result = rows(queries.learn_topic_ranking(spark, realistic_dir))
    actual = [label for _, rank, label, _, _ in result if rank == 1]
    hit_ranks = [rank for _, rank, label, topic, _ in result if label == topic]
    assert (
        accuracy_gain_over_baseline(hit_ranks.count(1), actual) > 0.3
        and accuracy_gain_over_baseline(len(hit_ranks), actual, guesses=3) > 0.2
    )
    for ranking in zip(result[::3], result[1::3], result[2::3], strict=True):
        _, ranks, _, topics, probabilities = zip(*ranking)
        assert ranks == (1, 2, 3) and len(set(topics)) == 3
        assert 1 >= probabilities[0] >= probabilities[1] >= probabilities[2] >= 0


def test_new_post_predictions_beat_baseline_on_warehouse_labels(spark, large_dir):
    predictions = {
        tweet_id: labels
        for tweet_id, *labels in rows(
            queries.learn_and_label_new_posts(spark, large_dir)
        )
    }
    warehouse_records = defaultdict(list)
    for record in read_records(large_dir, "wh_tweets"):
        if record["tweet_id"] in predictions:
            warehouse_records[record["tweet_id"]].append(record)
    assert len(warehouse_records) >= 300
    for i, task in enumerate(LABEL_TASKS):
        actual = {
            tweet_id: min(record[task] for record in records)
            for tweet_id, records in warehouse_records.items()
        }
        assert (
            accuracy_gain_over_baseline(
                sum(
                    predictions[tweet_id][i] == label
                    for tweet_id, label in actual.items()
                ),
                list(actual.values()),
            )
            > 0.3
        )


def test_cross_validation_evaluates_every_post(spark, realistic_dir):
    num_posts = len(
        {
            row["tweet_id"]
            for row in read_records(realistic_dir, "wh_tweets")
            if row["language"] == "en"
        }
    )
    report = queries.classifier_evaluation(spark, realistic_dir).toPandas()
    assert set(report.task) == {"emotion", "entity"}
    for _, metrics in report.groupby("task"):
        assert metrics.support.sum() == metrics.predicted.sum() == num_posts
        assert (metrics.correct.sum() - metrics.support.max()) / num_posts > 0.2
        assert np.allclose(metrics.recall, metrics.correct / metrics.support)


def test_cross_validation_does_not_leak_duplicates_across_folds(spark, tmp_path):
    rng = random.Random(1)
    examples = [
        ("".join(rng.choices("abcdefgh", k=12)), rng.choice(["joy", "anger"]))
        for _ in range(300)
    ]
    posts = [
        tweet(f"{i} {text}", text=text, emotion=label)
        for text, label in examples
        for i in range(4)
    ]
    report = queries.classifier_evaluation(
        spark, write_tables(tmp_path, wh_tweets=posts), tasks=["emotion"]
    ).toPandas()
    assert report.correct.sum() / report.support.sum() < 0.65


def test_saved_model_handles_edge_case_texts_and_is_reusable_by_other_jobs(
    spark, tmp_path
):
    train_posts = [
        tweet(f"{word}{i}", text=f"{word} {i}", sentiment=label)
        for word, label, count in (("sun", "warm", 12), ("ice", "cold", 8))
        for i in range(count)
    ]
    texts = ["ICE", "", "🔥 unheard", "ice " * 50_000]
    test_posts = [
        tweet(str(i), text=text, sentiment="unseen", created_at=SPLIT_DATE)
        for i, text in enumerate(texts)
    ]
    raw_rows = [make_export_row(1, "a", "9", text="sun" + " " * 600 + "ice ice ice")]
    data_dir = write_tables(
        tmp_path,
        wh_tweets=train_posts + test_posts,
        raw_dataset_rows=raw_rows,
        label_lexicon=LEXICON,
    )
    result = rows(
        queries.learn_sentiment(spark, data_dir, out_dir=f"{tmp_path}/models")
    )
    assert [row[2] for row in result] == ["cold", "warm", "warm", "cold"]
    assert [row[3] for row in result[1:]] == pytest.approx([0.6, 0.6, 1.0])

    labels_df = labelling.label_posts(
        spark, data_dir, models={"sentiment": f"learned:{tmp_path}/models/sentiment"}
    )
    assert rows(labels_df.select("sentiment")) == [("cold",)]


def test_model_trained_on_sample_scores_full_test_set(spark, sample_dir, tmp_path):
    full_result = rows(
        queries.learn_sentiment(spark, sample_dir, out_dir=f"{tmp_path}/whole")
    )
    sampled_result = rows(
        queries.learn_sentiment(
            spark, sample_dir, out_dir=f"{tmp_path}/sampled", max_examples=500
        )
    )
    assert [row[:2] for row in sampled_result] == [row[:2] for row in full_result]
    priors_df = spark.read.parquet(f"{tmp_path}/sampled/sentiment/v*").where(
        "token = ''"
    )
    assert (
        300
        < sum(math.exp(weight) for (weight,) in rows(priors_df.select("weight")))
        < 600
    )


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    data_dir = write_tables(tmp_path, wh_tweets=[tweet("1", created_at=SPLIT_DATE)])
    assert queries.learn_sentiment(spark, data_dir).isEmpty()
    assert queries.learn_topic_ranking(spark, data_dir).isEmpty()


def forecast_error_vs_seasonal_naive(spark, data_dir) -> float:
    records = read_records(data_dir, "wh_tweets")
    counts = Counter(
        (row["search_query"], row["created_at"].replace(minute=0, second=0))
        for row in records
    )
    result = rows(queries.volume_forecast(spark, data_dir))
    assert (
        len({row[:2] for row in result})
        == len(result)
        == 168 * len({query for query, _ in counts})
    )
    assert all(actual == counts[query, hour] for query, hour, actual, _ in result)
    abs_error = sum(abs(actual - forecast) for *_, actual, forecast in result)
    return abs_error / sum(
        abs(actual - counts[query, hour - timedelta(7)])
        for query, hour, actual, _ in result
    )


def test_forecast_beats_seasonal_naive_baseline(spark, realistic_dir):
    assert forecast_error_vs_seasonal_naive(spark, realistic_dir) < 0.8


@pytest.mark.parametrize("first_day", [14, 16])
def test_forecast_beats_seasonal_naive_baseline_with_partial_first_week(
    spark, large_dir, tmp_path, first_day
):
    start = datetime(2023, 4, first_day)
    recent_posts = [
        row
        for row in read_records(large_dir, "wh_tweets")
        if row["created_at"] >= start
    ]
    assert (
        forecast_error_vs_seasonal_naive(
            spark, write_tables(tmp_path, wh_tweets=recent_posts)
        )
        < 0.9
    )


def test_forecast_matches_constant_rate_with_short_history(spark, tmp_path):
    posts = [
        tweet(
            "1",
            search_query=f"{days} days old",
            created_at=datetime(2023, 4, 24) - timedelta(hours=hour + 1),
        )
        for days in (3, 8)
        for hour in range(24 * days)
    ]
    result = queries.volume_forecast(
        spark, write_tables(tmp_path, wh_tweets=posts * 40)
    )
    assert Counter(rows(result.select("forecast"))) == {(40.0,): 2 * 168}


def test_forecast_excludes_holdout_week_from_training(spark, odd_dir, tmp_path):
    history = [
        row
        for row in read_records(odd_dir, "wh_tweets")
        if row["created_at"] < datetime(2023, 4, 24)
    ]
    history.append(
        tweet("old", search_query="ancient", created_at=datetime(1970, 1, 1))
    )
    expected = rows(
        queries.volume_forecast(spark, write_tables(tmp_path, wh_tweets=history)).drop(
            "actual"
        )
    )
    holdout = [
        tweet("new", search_query=query, created_at=SPLIT_DATE)
        for query in ("movie", "unseen")
    ] * 500
    assert (
        rows(
            queries.volume_forecast(
                spark, write_tables(tmp_path, wh_tweets=holdout)
            ).drop("actual")
        )
        == expected
    )
    assert all(math.isfinite(forecast) and forecast >= 0 for *_, forecast in expected)
    assert len(expected) == 168 * len({row["search_query"] for row in history})


def test_segments_are_compact_and_stable(spark, realistic_dir):
    users = queries.author_segments(spark, realistic_dir).toPandas()
    features = np.log1p(users[list(USER_COUNTS)].clip(lower=0).to_numpy())
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[users.segment == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == users.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_no_empty_segments_with_few_distinct_points(spark, tmp_path, distinct):
    follower_counts = [-4] * 300 + list(range(distinct))
    users = [
        {"user_id": str(i), **dict.fromkeys(USER_COUNTS, 7), "followers_count": count}
        for i, count in enumerate(follower_counts)
    ]
    result = queries.author_segments(spark, write_tables(tmp_path, wh_users=users))
    assert rows(result.select("segment").distinct()) == [
        (segment,) for segment in range(min(distinct, 5))
    ]


def make_topic_posts(
    query: str, num_posts: int, num_filler_words: int, theme_words: dict[str, list[str]]
) -> list[dict]:
    """Generate synthetic posts, adding three theme words to those whose sentiment is in ``theme_words``."""
    rng, posts = random.Random(num_posts), []
    filler = ["".join(rng.choices("bdgklmnprst", k=6)) for _ in range(num_filler_words)]
    for i in range(num_posts):
        sentiment = rng.choice([*theme_words, "neutral", "neutral"])
        words = rng.choices(filler, k=8) + (
            rng.sample(theme_words[sentiment], 3) if sentiment in theme_words else []
        )
        text = (
            f"the {query} "
            + " ".join(rng.sample(words, len(words)))
            + " https://site.example/page"
        )
        posts.append(tweet(str(i), text=text, sentiment=sentiment, search_query=query))
    return posts


def test_topic_discovery_recovers_themes_per_query_regardless_of_post_count(
    spark, tmp_path
):
    true_themes = {
        "movie": {
            "positive": ["dragon", "flame", "scales", "wings"],
            "negative": ["frost", "snow", "wall", "winter"],
        },
        "book": {
            "positive": ["ink", "page", "quill", "wings"],
            "negative": ["delay", "late", "wait", "winter"],
        },
    }
    posts = make_topic_posts(
        "movie", 9000, 3000, true_themes["movie"]
    ) + make_topic_posts("book", 300, 300, true_themes["book"])
    posts += make_topic_posts("noise", 600, 200, {})
    themes = queries.topic_discovery(
        spark, write_tables(tmp_path, wh_tweets=posts)
    ).collect()
    expected = [(query, 0.0, []) for query in ("movie", "book", "noise")]
    for query, words in true_themes.items():
        expected += [(query, -1.0, words["negative"]), (query, 1.0, words["positive"])]
    assert sorted(
        (row.search_query, row.net_sentiment, sorted(row.words)) for row in themes
    ) == sorted(expected)


def test_topic_discovery_disk_io_per_post_is_bounded_with_long_post(spark, tmp_path):
    theme_words = ["dragon", "flame", "scales", "wings"]
    posts = make_topic_posts("movie", 20_000, 3000, {"positive": theme_words})
    posts.append(tweet("long", text=" ".join(post["text"] for post in posts[:20])))
    data_dir = write_tables(tmp_path, wh_tweets=posts)
    themes, disk_io_bytes = run_with_disk_io(
        spark, lambda: queries.topic_discovery(spark, data_dir).collect()
    )
    assert sorted(sorted(row.words) for row in themes) == [[], theme_words]
    assert sum(row.posts for row in themes) == len(posts)
    assert 0 < disk_io_bytes / len(posts) < 900


def test_theme_post_and_sentiment_counts_match_brute_force(spark, sample_dir):
    themes = queries.search_themes(spark, sample_dir, words_per_theme=1000).collect()
    assert sum(theme.theme > 0 for theme in themes) >= 10 and all(
        len(row.words) == row.n_words for row in themes
    )
    tweet_ids = defaultdict(set)
    for post in read_records(sample_dir, "themed_posts"):
        words = set(re.findall("[a-z]+", post["text"].lower()))
        query_themes = [
            theme for theme in themes if theme.search_query == post["search_query"]
        ]
        best_theme = min(
            query_themes,
            key=lambda theme: (-len(words.intersection(theme.words)), theme.theme),
        )
        for sentiment in ("any", post["sentiment"]):
            tweet_ids[best_theme.search_query, best_theme.theme, sentiment].add(
                post["tweet_id"]
            )
    for theme in themes:
        expected = [
            len(tweet_ids[theme.search_query, theme.theme, label])
            for label in ("any", "positive", "negative")
        ]
        assert [theme.posts, theme.positive_posts, theme.negative_posts] == expected


@pytest.mark.parametrize(
    "job",
    [
        queries.learn_sentiment,
        queries.learn_topic_ranking,
        queries.learn_and_label_new_posts,
        queries.classifier_evaluation,
        queries.volume_forecast,
        queries.author_segments,
        queries.topic_discovery,
    ],
)
def test_job_returns_no_nulls_for_edge_cases_and_no_rows_for_empty_input(
    spark, odd_dir, empty_dir, job
):
    edge_case_df = job(spark, odd_dir)
    empty_df = job(spark, empty_dir)
    assert all(None not in row for row in rows(edge_case_df.drop("precision")))
    assert empty_df.dtypes == edge_case_df.dtypes and empty_df.isEmpty()

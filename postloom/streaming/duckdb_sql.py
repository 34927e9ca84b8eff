"""Batch DuckDB reference queries, used in tests to verify each streaming job's output after it catches up."""

from postloom.cleaning.duckdb_sql import (
    API_POSTS,
    API_USERS,
    EXPORT_ROWS,
    LATEST_PROFILE_ORDER,
    PARSED_TIME,
)
from postloom.dashboard.duckdb_sql import RECORDS_BY_GRAIN
from postloom.labelling.duckdb_sql import LEXICON_LABELS

STREAM_API_TO_WAREHOUSE = f"""
    WITH posts AS (
        FROM (SELECT * REPLACE ({PARSED_TIME.format("created_at")} AS created_at) FROM {API_POSTS})
        WHERE language = 'en' AND COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY raw_id DESC, position DESC) = 1),
    {LEXICON_LABELS}
    SELECT tweet_id, user_id, created_at, like_count, sentiment, emotion, topic, entity
    FROM posts JOIN text_labels USING (text)
"""

STREAM_USER_UPSERT = f"""
    FROM (SELECT * EXCLUDE (location) REPLACE (coalesce(description, '') AS description) FROM {API_USERS})
    WHERE user_id IS NOT NULL AND tweet_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {LATEST_PROFILE_ORDER}) = 1
"""

STREAM_LABEL_WINDOWS = f"""
    SELECT grain, period_start AS window_start, search_query, sentiment, count(*) AS records
    FROM {RECORDS_BY_GRAIN} GROUP BY ALL
"""

STREAM_LATE_POSTS = f"""
    SELECT collection_name, date_trunc('hour', posted) AS hour_start,
           count(*) FILTER (delay <= 86400) AS on_time_rows, count(*) FILTER (delay > 86400) AS late_rows,
           max(delay) AS max_delay_seconds
    FROM (SELECT collection_name, {PARSED_TIME.format("created_at")} AS posted,
                 date_diff('second', posted, {PARSED_TIME.format("landed_at")}) AS delay
          FROM {EXPORT_ROWS})
    WHERE delay IS NOT NULL
    GROUP BY ALL
"""

STREAM_HASHTAG_SENTIMENT = """
    SELECT created_at::DATE AS day, tag, sentiment, count(DISTINCT tweet_id) AS posts
    FROM wh_tweets JOIN wh_hashtags USING (tweet_id)
    WHERE tag <> ''
    GROUP BY ALL
"""

STREAM_DOMINANT_SENTIMENT = """
    SELECT user_id, first(sentiment ORDER BY tally DESC, sentiment) AS sentiment, max(tally) AS sentiment_votes,
           sum(tally)::BIGINT AS votes, max(latest) AS last_at
    FROM (SELECT user_id, sentiment, count(DISTINCT tweet_id) AS tally, max(created_at) AS latest
          FROM wh_tweets GROUP BY ALL)
    GROUP BY user_id
"""

"""DuckDB reference queries for the graph jobs that can be expressed in SQL. Tests compare job output against them."""

from postloom.cleaning.duckdb_sql import EXPORT_ROWS

INTERACTIONS = """(
    SELECT DISTINCT tweet_id, posts.user_id AS author_id, wh_mentions.user_id AS mentioned_id, likes
    FROM (SELECT *, max(like_count) OVER (PARTITION BY tweet_id) AS likes FROM wh_tweets) AS posts
    JOIN wh_mentions USING (tweet_id))"""

TOP_INTERACTIONS = f"""
    SELECT row_number() OVER (ORDER BY likes DESC, author_id, mentioned_id)::INT AS rank, *
    FROM (SELECT author_id, mentioned_id, count(*) AS posts, sum(likes)::BIGINT AS likes
          FROM {INTERACTIONS} GROUP BY ALL)
    QUALIFY rank <= 50
"""

INTERACTION_NODES = f"""
    WITH links AS {INTERACTIONS}
    SELECT user_id,
           (SELECT count(DISTINCT mentioned_id) FROM links WHERE author_id = user_id) AS out_degree,
           (SELECT count(DISTINCT author_id) FROM links WHERE mentioned_id = user_id) AS in_degree,
           (SELECT coalesce(sum(likes), 0)::BIGINT FROM (SELECT DISTINCT tweet_id, author_id, likes FROM links)
            WHERE author_id = user_id) AS likes_as_author,
           (SELECT coalesce(sum(likes), 0)::BIGINT
            FROM (SELECT DISTINCT tweet_id, mentioned_id, likes FROM links)
            WHERE mentioned_id = user_id) AS likes_as_mentioned
    FROM (SELECT author_id AS user_id FROM links UNION SELECT mentioned_id FROM links)
"""

REPLY_THREADS = f"""
    WITH RECURSIVE posts AS (
        SELECT status_id AS tweet_id, min(reply_to_status_id) AS parent_id
        FROM {EXPORT_ROWS} WHERE status_id IS NOT NULL GROUP BY status_id),
    threads AS (
        SELECT tweet_id, tweet_id AS root_id, 0 AS depth FROM posts
        WHERE parent_id IS NULL OR parent_id NOT IN (SELECT tweet_id FROM posts)
        UNION ALL
        SELECT posts.tweet_id, root_id, depth + 1 FROM posts JOIN threads ON parent_id = threads.tweet_id)
    SELECT tweet_id, root_id, depth, thread_size
    FROM posts
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM threads) USING (tweet_id)
"""

"""DuckDB reference queries for the load and maintenance jobs. Tests compare job output against them."""

from postloom.cleaning.duckdb_sql import (
    API_ELEMENTS,
    API_POSTS,
    API_USERS,
    EXPORT_ROWS,
    EXPORT_USERS,
    INTEGRATE_SOURCES,
    LOADABLE_POSTS,
    LATEST_PROFILE_ORDER,
)
from postloom.labelling.duckdb_sql import LEXICON_LABELS
from postloom.sources.schemas import CHILD_SCHEMAS, STAR_SCHEMAS

_LABELLED_POSTS = "SELECT posts.*, sentiment, emotion, topic, entity FROM posts JOIN text_labels USING (text)"

API_TO_WAREHOUSE = f"""
    WITH posts AS (FROM {LOADABLE_POSTS} WHERE source = 'twitter' AND language = 'en'), {LEXICON_LABELS}
    {_LABELLED_POSTS}
"""

DATASET_TO_WAREHOUSE = f"""
    WITH posts AS (FROM {LOADABLE_POSTS} WHERE source = 'dataset'), {LEXICON_LABELS}
    {_LABELLED_POSTS}
"""

SEARCH_STAR_LOAD = f"""
    SELECT status_id AS tweet_id,
           arg_max(mentions_user_id, raw_id) FILTER (mentions_screen_name IS NOT NULL) AS mention_user_id,
           arg_max(mentions_screen_name, raw_id) FILTER (mentions_user_id IS NOT NULL) AS mention_username,
           arg_max(urls_url, raw_id) AS display_url,
           arg_max(string_split(hashtags, ' ')[-1], raw_id) AS tag
    FROM {EXPORT_ROWS}
    WHERE search_query IS NOT NULL AND status_id IS NOT NULL
    GROUP BY status_id
    HAVING bool_or(search_query = 'season 8')
"""

SWEEP_RESTART_REPORT = f"""
    SELECT search_query,
           count(*) FILTER (stage = 'land') AS landed_rows,
           count(*) FILTER (stage = 'clean') AS clean_rows,
           count(*) FILTER (stage = 'load') AS loaded_rows,
           clean_rows - loaded_rows AS quarantined_rows
    FROM (SELECT DISTINCT search_query FROM search_configs)
    LEFT JOIN (SELECT search_query, 'land' AS stage FROM {EXPORT_ROWS}
               UNION ALL SELECT search_query, 'clean' FROM ({INTEGRATE_SOURCES}) WHERE source = 'dataset'
               UNION ALL SELECT search_query, 'load' FROM {LOADABLE_POSTS} WHERE source = 'dataset')
    USING (search_query)
    GROUP BY search_query
"""

SEARCH_FULL_REFRESH = f"""
    SELECT source, search_query, count(*) AS records, count(DISTINCT tweet_id) AS posts,
           sum(like_count)::BIGINT AS likes, min(created_at) AS first_at, max(created_at) AS last_at
    FROM (FROM wh_tweets WHERE NOT (source = 'dataset' AND search_query = 'movie')
          UNION ALL BY NAME
          FROM {LOADABLE_POSTS} WHERE source = 'dataset' AND search_query = 'movie')
    GROUP BY ALL
"""

USERS_UPSERT = f"""
    SELECT * FROM (
        SELECT * REPLACE (coalesce(description, '') AS description) FROM (
            SELECT *, 'stored' AS origin FROM wh_users
            UNION ALL SELECT * EXCLUDE (location), 'twitter' FROM {API_USERS}
            UNION ALL SELECT * EXCLUDE (search_query), 'dataset' FROM {EXPORT_USERS}))
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY tweet_count DESC, origin = 'stored' DESC, origin = 'twitter' DESC, {LATEST_PROFILE_ORDER}) = 1
"""

POST_COUNTS_UPSERT = f"""
    WITH stored AS (
        SELECT tweet_id, max([like_count, retweet_count, reply_count, quote_count]) AS old
        FROM wh_tweets GROUP BY tweet_id),
    fetched AS (
        SELECT tweet_id,
               last([like_count, retweet_count, reply_count, quote_count] ORDER BY raw_id, position) AS new
        FROM {API_POSTS}
        WHERE language = 'en' AND COLUMNS('tweet_id|_count') IS NOT NULL GROUP BY tweet_id)
    SELECT tweet_id, counts[1] AS like_count, counts[2] AS retweet_count, counts[3] AS reply_count,
           counts[4] AS quote_count,
           CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'unchanged' END AS action
    FROM (SELECT *, coalesce(new, old) AS counts FROM stored FULL JOIN fetched USING (tweet_id))
"""

WAREHOUSE_REBUILD = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, (SELECT count(*) FROM wh_{table}) AS rows_read,
           count(*) AS rows_inserted, count(DISTINCT {key}) AS distinct_keys,
           min({key}) AS min_key, max({key}) AS max_key
    FROM (SELECT DISTINCT * FROM wh_{table})"""
    for table, key in (
        (table, schema.names[0]) for table, schema in STAR_SCHEMAS.items()
    )
)

STAR_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{relation}' AS relation, count(*) AS checked_rows, count(*) FILTER (matches IS NULL) AS orphan_rows,
           count(DISTINCT {key}) FILTER (matches IS NULL) AS orphan_keys,
           count(*) FILTER (matches > 1) AS ambiguous_rows
    FROM wh_{table} LEFT JOIN (SELECT {key}, count(*) AS matches FROM wh_{parent} GROUP BY ALL) USING ({key})"""
    for relation, table, key, parent in (
        *((child, child, "tweet_id", "tweets") for child in CHILD_SCHEMAS),
        ("authors", "tweets", "user_id", "users"),
        ("mentioned_users", "mentions", "user_id", "users"),
    )
)

LOAD_ACROSS_FORMATS = f"""
    WITH posts AS (SELECT DISTINCT * EXCLUDE (raw_id, position, source, search_query) FROM {API_POSTS}),
    listed AS (
        SELECT tweet_id, list(DISTINCT tag ORDER BY tag) AS tags
        FROM (SELECT post.id AS tweet_id, unnest(post.entities.hashtags).tag AS tag FROM {API_ELEMENTS})
        WHERE tag IS NOT NULL GROUP BY ALL)
    SELECT unnest(['json', 'orc']) AS source_format, unnest(['orc', 'json']) AS sink_format,
           posts.*, coalesce(tags, []) AS tags
    FROM posts LEFT JOIN listed USING (tweet_id)
"""

"""DuckDB reference queries that provide the expected results for tests of the cleaning jobs."""

# Shared SQL fragments. PARSED_TIME is a format template that takes the name of a string column.
PARSED_TIME = r"""
    CASE WHEN regexp_full_match(
                  {0}, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d\.\d{{1,6}}Z)')
              AND {0}[1:4] <> '0000' AND {0}[12:13] < '24' AND {0}[18:19] < '60'
         THEN try_cast({0}[1:19] AS TIMESTAMP) END"""

API_ELEMENTS = """(
    SELECT _id AS raw_id, (generate_subscripts(_airbyte_data.data, 1) - 1)::INT AS position,
           unnest(_airbyte_data.data) AS post
    FROM raw_api_pages)"""

API_POSTS = f"""(
    SELECT raw_id, position, post.id AS tweet_id, 'twitter' AS source, 'movie' AS search_query,
           post.author_id AS user_id, post.created_at, post.lang AS language, post.text,
           post.public_metrics.retweet_count, post.public_metrics.reply_count,
           post.public_metrics.like_count, post.public_metrics.quote_count
    FROM {API_ELEMENTS})"""

API_USERS = """(
    SELECT u.id AS user_id, u.name, u.username, u.description, u.location,
           u.public_metrics.followers_count, u.public_metrics.following_count,
           u.public_metrics.tweet_count, u.public_metrics.listed_count
    FROM (SELECT unnest(_airbyte_data.includes.users) AS u FROM raw_api_pages))"""

EXPORT_ROWS = """(
    SELECT _id AS raw_id, collection_name, search_query, _airbyte_emitted_at AS landed_at, _airbyte_data.*
    FROM raw_dataset_rows LEFT JOIN search_configs USING (collection_name))"""

EXPORT_POSTS = f"""(
    SELECT raw_id, 0 AS position, status_id AS tweet_id, 'dataset' AS source, search_query, user_id,
           created_at, lang AS language, text,
           retweet_count, 0 AS reply_count, favorite_count AS like_count, 0 AS quote_count
    FROM {EXPORT_ROWS})"""

EXPORT_USERS = f"""(
    SELECT search_query, user_id, name, screen_name AS username, description, followers_count,
           friends_count AS following_count, statuses_count AS tweet_count, listed_count
    FROM {EXPORT_ROWS})"""

LATEST_PROFILE_ORDER = """tweet_count DESC, followers_count DESC, following_count DESC, listed_count DESC,
    name DESC, username DESC, description DESC"""

INTEGRATE_SOURCES = f"""
    SELECT * EXCLUDE (raw_id, position) FROM {API_POSTS}
    UNION
    SELECT * EXCLUDE (raw_id, position) FROM {EXPORT_POSTS} WHERE search_query IS NOT NULL
"""

LOADABLE_POSTS = f"""(
    SELECT * FROM (SELECT * REPLACE ({PARSED_TIME.format("created_at")} AS created_at)
                   FROM ({INTEGRATE_SOURCES}))
    WHERE COLUMNS(*) IS NOT NULL AND length(language) = 2)"""

API_LATEST_USERS = f"""
    SELECT * FROM {API_USERS}
    WHERE user_id IS NOT NULL AND tweet_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {LATEST_PROFILE_ORDER}, location DESC) = 1
"""

API_POST_ENTITIES = f"""
    SELECT 'mention' AS kind, tweet_id, item.username AS value, item.id AS user_id
    FROM (SELECT post.id AS tweet_id, unnest(post.entities.mentions) AS item FROM {API_ELEMENTS})
    WHERE tweet_id IS NOT NULL AND item.username IS NOT NULL AND item.id IS NOT NULL
    UNION
    SELECT 'url', tweet_id, item.display_url, NULL
    FROM (SELECT post.id AS tweet_id, unnest(post.entities.urls) AS item FROM {API_ELEMENTS})
    UNION
    SELECT 'hashtag', tweet_id, item.tag, NULL
    FROM (SELECT post.id AS tweet_id, unnest(post.entities.hashtags) AS item FROM {API_ELEMENTS})
"""

API_POST_ANNOTATIONS = f"""
    SELECT * FROM (
        SELECT 'annotation' AS kind, tweet_id, item.type AS category, item.normalized_text AS name
        FROM (SELECT post.id AS tweet_id, unnest(post.entities.annotations) AS item FROM {API_ELEMENTS})
        WHERE item.probability > 0.9::DOUBLE
        UNION
        SELECT 'context', tweet_id, item.domain.name, item.entity.name
        FROM (SELECT post.id AS tweet_id, unnest(post.context_annotations) AS item FROM {API_ELEMENTS}))
    WHERE COLUMNS(*) IS NOT NULL
"""

API_CLEAN_STAR = f"""
    WITH entities AS ({API_POST_ENTITIES}), annotations AS ({API_POST_ANNOTATIONS})
    SELECT 'clean_tweets' AS table_name, count(*) AS row_count
    FROM (SELECT DISTINCT * EXCLUDE (raw_id, position) FROM {API_POSTS})
    UNION ALL SELECT 'clean_users', count(*) FROM ({API_LATEST_USERS})
    UNION ALL SELECT 'clean_mentions', count(*) FROM entities WHERE kind = 'mention'
    UNION ALL SELECT 'clean_urls', count(*) FROM entities WHERE kind = 'url'
    UNION ALL SELECT 'clean_hashtags', count(*) FROM entities WHERE kind = 'hashtag'
    UNION ALL SELECT 'clean_annotations', count(*) FROM annotations WHERE kind = 'annotation'
    UNION ALL SELECT 'clean_context_annotations', count(*) FROM annotations WHERE kind = 'context'
"""

DATASET_LATEST_USERS = f"""
    SELECT * REPLACE (coalesce(description, '') AS description) FROM (
        SELECT * FROM {EXPORT_USERS}
        WHERE search_query IS NOT NULL AND user_id IS NOT NULL AND tweet_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY search_query, user_id ORDER BY {LATEST_PROFILE_ORDER}) = 1)
"""

_EXPORT_ENTITIES = f"""(
    SELECT search_query, 'mention' AS kind, status_id AS tweet_id, mentions_screen_name AS value,
           mentions_user_id AS user_id
    FROM {EXPORT_ROWS}
    WHERE status_id IS NOT NULL AND mentions_screen_name IS NOT NULL AND mentions_user_id IS NOT NULL
    UNION
    SELECT search_query, 'url', status_id, urls_url, NULL FROM {EXPORT_ROWS} WHERE urls_url IS NOT NULL
    UNION
    SELECT search_query, 'hashtag', status_id, unnest(string_split(hashtags, ' ')), NULL FROM {EXPORT_ROWS})"""

DATASET_POST_ENTITIES = (
    f"SELECT DISTINCT * EXCLUDE (search_query) FROM {_EXPORT_ENTITIES}"
)

DATASET_CLEAN_STAR = f"""
    WITH written AS (
        SELECT search_query, 'clean_tweets' AS table_name
        FROM (SELECT DISTINCT * EXCLUDE (raw_id) FROM {EXPORT_POSTS})
        UNION ALL SELECT search_query, 'clean_users' FROM ({DATASET_LATEST_USERS})
        UNION ALL SELECT search_query, 'clean_' || kind || 's' FROM {_EXPORT_ENTITIES})
    SELECT search_query, table_name, count(written.table_name) AS row_count
    FROM (SELECT DISTINCT search_query,
                 'clean_' || unnest(['tweets', 'users', 'mentions', 'urls', 'hashtags']) AS table_name
          FROM search_configs)
    LEFT JOIN written USING (search_query, table_name)
    GROUP BY ALL
"""

VALIDATE_AND_QUARANTINE = f"""
    SELECT source, raw_id, position, tweet_id, parsed AS created_at,
           list_filter([
               if(tweet_id IS NULL, 'missing_id', NULL),
               if(user_id IS NULL, 'missing_author', NULL),
               if(text IS NULL, 'missing_text', NULL),
               if(retweet_count IS NULL OR reply_count IS NULL OR like_count IS NULL OR quote_count IS NULL,
                  'missing_count', NULL),
               if(parsed IS NULL, 'bad_time', NULL),
               if(length(language) IS DISTINCT FROM 2, 'bad_language', NULL)
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM (SELECT *, {PARSED_TIME.format("created_at")} AS parsed
          FROM (FROM {API_POSTS} UNION ALL FROM {EXPORT_POSTS}))
"""

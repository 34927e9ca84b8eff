"""DuckDB SQL reference implementations of the dashboard queries, used by the tests to compute expected results."""

from postloom.graph.duckdb_sql import INTERACTIONS
from postloom.sources.schemas import LABEL_TASKS

_PROFILES = """(
    SELECT user_id, username, followers_count, following_count, tweet_count, listed_count FROM wh_users
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY tweet_count DESC, followers_count DESC, following_count DESC, listed_count DESC, username DESC
    ) = 1)"""

RECORDS_BY_GRAIN = """(
    SELECT *, date_trunc(grain, created_at)::TIMESTAMP AS period_start
    FROM (SELECT *, unnest(['day', 'hour']) AS grain FROM wh_tweets))"""

RECORDS_OVERVIEW = """
    SELECT count(*) AS records, count(DISTINCT tweet_id) AS posts,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM wh_tweets
"""

RECORDS_TIMELINE = f"SELECT grain, period_start, count(*) AS records FROM {RECORDS_BY_GRAIN} GROUP BY ALL"

SENTIMENT_OVERVIEW = """
    SELECT count(*) AS records,
           count(*) FILTER (sentiment = 'positive') AS positive,
           count(*) FILTER (sentiment = 'neutral') AS neutral,
           count(*) FILTER (sentiment = 'negative') AS negative,
           (positive - negative) / nullif(records, 0) AS mean_score
    FROM wh_tweets
"""

LABEL_COUNTS = """
    SELECT task, label, count(*) AS records
    FROM (UNPIVOT wh_tweets ON sentiment, emotion, topic, entity INTO NAME task VALUE label)
    GROUP BY ALL
"""

LABEL_TIMELINE = f"""
    SELECT task, grain, period_start, label, count(*) AS records
    FROM (UNPIVOT {RECORDS_BY_GRAIN} ON sentiment, emotion INTO NAME task VALUE label)
    GROUP BY ALL
"""

LABEL_DAILY_RHYTHM = """
    SELECT task, hour(created_at)::INT AS hour_of_day, label, count(*) AS records,
           count(*) / sum(count(*)) OVER (PARTITION BY task, hour_of_day) AS share
    FROM (UNPIVOT wh_tweets ON sentiment, emotion INTO NAME task VALUE label)
    GROUP BY task, hour_of_day, label
"""

LABEL_CUBE = """
    SELECT search_query, sentiment, emotion, topic,
           count(*) AS records, count(DISTINCT tweet_id) AS posts, count(DISTINCT user_id) AS authors
    FROM wh_tweets
    GROUP BY CUBE (search_query, sentiment, emotion, topic)
    HAVING count(*) > 0
"""

DOMINANT_SENTIMENT = """
    SELECT user_id, sentiment, count(*) AS sentiment_records,
           sum(count(*)) OVER (PARTITION BY user_id)::BIGINT AS records, sentiment_records / records AS share
    FROM wh_tweets
    GROUP BY user_id, sentiment
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, sentiment) = 1
"""

USER_STATS_BY_SENTIMENT = f"""
    SELECT sentiment, count(*) AS users,
           avg(followers_count) AS mean_followers_count, avg(following_count) AS mean_following_count,
           avg(tweet_count) AS mean_tweet_count, avg(listed_count) AS mean_listed_count
    FROM ({DOMINANT_SENTIMENT}) JOIN {_PROFILES} USING (user_id)
    GROUP BY sentiment
"""

TOP_USERS = f"""
    SELECT search_query,
           row_number() OVER (PARTITION BY search_query ORDER BY followers_count DESC, user_id)::INT AS rank,
           user_id, username, followers_count, following_count, tweet_count, listed_count, posts, likes
    FROM (SELECT search_query, user_id, count(*) AS posts, sum(likes)::BIGINT AS likes
          FROM (SELECT search_query, user_id, tweet_id, max(like_count) AS likes FROM wh_tweets GROUP BY ALL)
          GROUP BY ALL)
    JOIN {_PROFILES} USING (user_id)
    QUALIFY rank <= 20
"""

TOP_POSTS = """
    SELECT search_query,
           row_number() OVER (
               PARTITION BY search_query ORDER BY like_count DESC, retweet_count DESC, tweet_id)::INT AS rank,
           tweet_id, user_id, text, sentiment, like_count, retweet_count, reply_count, quote_count
    FROM (FROM wh_tweets QUALIFY row_number() OVER (
              PARTITION BY search_query, tweet_id
              ORDER BY (like_count, retweet_count, reply_count, quote_count, user_id, text, sentiment) DESC) = 1)
    QUALIFY rank <= 20
"""

WORD_CLOUDS = """
    SELECT cloud, row_number() OVER (PARTITION BY cloud ORDER BY count(*) DESC, term)::INT AS rank,
           term, count(*) AS records, count(DISTINCT tweet_id) AS posts
    FROM (SELECT 'hashtags' AS cloud, tag AS term, tweet_id FROM wh_hashtags
          UNION ALL SELECT 'links', display_url, tweet_id FROM wh_urls)
    WHERE term <> ''
    GROUP BY cloud, term
    QUALIFY rank <= 50
"""

ANNOTATION_SUNBURSTS = """
    WITH entries AS (
        SELECT 'annotations' AS chart, type AS category, annotation AS name FROM wh_annotations
        UNION ALL SELECT 'contexts', domain, entity FROM wh_context_annotations)
    SELECT chart, 2 AS level, category, name, count(*) AS records,
           count(*) / sum(count(*)) OVER (PARTITION BY chart, category) AS share
    FROM entries GROUP BY chart, category, name
    UNION ALL
    SELECT chart, 1, category, NULL, count(*), count(*) / sum(count(*)) OVER (PARTITION BY chart)
    FROM entries GROUP BY chart, category
    UNION ALL
    SELECT chart, 0, NULL, NULL, count(*), 1 FROM entries GROUP BY chart
"""

_POST_LISTS = ", ".join(
    f"""coalesce((SELECT list(DISTINCT child.{column} ORDER BY child.{column}) FROM wh_{table} AS child
                  WHERE child.tweet_id = posts.tweet_id AND child.{column} <> ''), []) AS {name}"""
    for name, table, column in (
        ("mentioned_ids", "mentions", "user_id"),
        ("tags", "hashtags", "tag"),
        ("links", "urls", "display_url"),
        ("annotations", "annotations", "annotation"),
        ("context_entities", "context_annotations", "entity"),
    )
)
POST_DETAIL = f"""
    SELECT tweet_id, user_id, like_count, username, followers_count, {_POST_LISTS}
    FROM (SELECT tweet_id, user_id, max(like_count) AS like_count FROM wh_tweets GROUP BY ALL) AS posts
    LEFT JOIN {_PROFILES} USING (user_id)
"""

FILTERED_DASHBOARD = """
    WITH shown AS (
        FROM wh_tweets
        WHERE search_query IN ('movie', 'season 8') AND language = 'en'
          AND created_at BETWEEN '2023-03-20 00:00:00' AND '2023-04-16 23:59:59'),
    negative AS (FROM shown WHERE sentiment = 'negative')
    SELECT chart, value, count(*) AS records
    FROM (SELECT 'sentiment' AS chart, sentiment AS value FROM shown
          UNION ALL SELECT 'emotion', emotion FROM negative
          UNION ALL SELECT 'day', strftime(created_at, '%Y-%m-%d') FROM negative
          UNION ALL SELECT 'hashtags', tag FROM wh_hashtags SEMI JOIN negative USING (tweet_id) WHERE tag <> '')
    GROUP BY ALL
"""

SIDE_FILTERS_ALL_VIEWS = f"""
    WITH followed AS (
        SELECT wh_tweets.*, followers_count FROM wh_tweets JOIN {_PROFILES} USING (user_id)
        WHERE search_query IN ('movie', 'Kel') AND created_at >= '2023-03-20' AND followers_count >= 100),
    upset AS (FROM followed WHERE emotion IN ('anger', 'sadness')),
    authors AS (
        SELECT user_id, followers_count, sentiment FROM upset GROUP BY user_id, followers_count, sentiment
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, sentiment) = 1),
    posts AS (SELECT tweet_id, max(like_count) AS likes FROM upset GROUP BY ALL),
    edges AS (
        SELECT DISTINCT tweet_id, upset.user_id AS author, wh_mentions.user_id AS mentioned, likes
        FROM upset JOIN wh_mentions USING (tweet_id) JOIN posts USING (tweet_id))
    SELECT 'hourly' AS chart, strftime(created_at, '%Y-%m-%d %H') AS item, emotion AS detail, count(*)::DOUBLE AS value
    FROM followed GROUP BY ALL
    UNION ALL SELECT 'user_stats', sentiment, '', avg(followers_count) FROM authors GROUP BY ALL
    UNION ALL (SELECT 'top_users', user_id, '', followers_count FROM authors ORDER BY 4 DESC, 2 LIMIT 20)
    UNION ALL (SELECT 'top_posts', tweet_id, '', likes FROM posts ORDER BY 4 DESC, 2 LIMIT 20)
    UNION ALL (
        SELECT 'interactions', author, mentioned, sum(likes) FROM edges GROUP BY ALL ORDER BY 4 DESC, 2, 3 LIMIT 50)
    UNION ALL SELECT 'annotations', type, annotation, count(*)
              FROM wh_annotations SEMI JOIN upset USING (tweet_id) GROUP BY ALL
    UNION ALL SELECT 'contexts', domain, entity, count(*)
              FROM wh_context_annotations SEMI JOIN posts USING (tweet_id) GROUP BY ALL
"""

CUSTOM_CHARTS = """
    WITH measured (chart, period_start, dimension_1, dimension_2, metrics, measures) AS (
        SELECT 'engagement', date_trunc('week', created_at)::TIMESTAMP, search_query, sentiment,
               ['records', 'authors', 'likes', 'mean_retweets'],
               [count(*), count(DISTINCT user_id), sum(like_count), avg(retweet_count)]
        FROM wh_tweets WHERE language = 'en' GROUP BY 2, 3, 4
        UNION ALL
        SELECT 'topics', date_trunc('month', created_at), topic, NULL, ['records', 'median_likes'],
               [count(*), median(like_count)]
        FROM wh_tweets WHERE like_count BETWEEN 1 AND 1000 GROUP BY 2, 3
        UNION ALL
        SELECT 'audience', NULL, NULL, NULL, ['min_followers', 'max_followers'],
               [min(followers_count), max(followers_count)]
        FROM wh_users HAVING count(*) > 0
        UNION ALL
        SELECT 'tags', date_trunc('day', created_at), tag, emotion, ['records'],
               [count(DISTINCT (tweet_id, created_at))]
        FROM wh_tweets JOIN wh_hashtags USING (tweet_id)
        WHERE tag <> '' AND emotion IN ('anger', 'joy') GROUP BY 2, 3, 4)
    SELECT * EXCLUDE (metrics, measures), unnest(metrics) AS metric, unnest(measures) AS value FROM measured
"""

_PERIODS = {grain: f"date_trunc('{grain}', created_at)" for grain in ("day", "hour")}
DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{chart}' AS chart, count(DISTINCT ({groups})) AS points, count(*) AS records FROM {rows}"
    for chart, groups, rows in (
        *((grain, period, "wh_tweets") for grain, period in _PERIODS.items()),
        *((task, task, "wh_tweets") for task in LABEL_TASKS),
        *(
            (f"sentiment_{grain}", f"sentiment, {period}", "wh_tweets")
            for grain, period in _PERIODS.items()
        ),
        *(
            (f"emotion_{grain}", f"emotion, {period}", "wh_tweets")
            for grain, period in _PERIODS.items()
        ),
        ("user_sentiment", "user_id, sentiment", "wh_tweets"),
        ("interactions", "author_id, mentioned_id", INTERACTIONS),
        ("hashtags", "tag", "wh_hashtags WHERE tag <> ''"),
        ("links", "display_url", "wh_urls WHERE display_url <> ''"),
        ("annotations", "type, annotation", "wh_annotations"),
        ("contexts", "domain, entity", "wh_context_annotations"),
    )
)

SQL_VIRTUAL_DATASET = """
    SELECT search_query, split_part(display_url, '/', 1) AS host, count(DISTINCT tweet_id) AS posts,
           count(DISTINCT tweet_id) FILTER (sentiment = 'positive') AS positive_posts,
           count(DISTINCT tweet_id) FILTER (sentiment = 'negative') AS negative_posts
    FROM wh_tweets JOIN wh_urls USING (tweet_id)
    WHERE host <> ''
    GROUP BY ALL
"""

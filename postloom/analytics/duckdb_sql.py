"""DuckDB reference queries that provide the expected results for tests of the exact analytics jobs."""

_TAG_USES = (
    "(SELECT DISTINCT tweet_id, lower(tag) AS tag FROM wh_hashtags WHERE tag <> '')"
)

_HOURLY = """(
    SELECT search_query, date_trunc('hour', created_at) AS hour_start, count(*) AS records,
           count(*) FILTER (sentiment = 'negative') AS negative_records,
           count(*) FILTER (sentiment = 'positive') AS positive_records
    FROM wh_tweets GROUP BY ALL)"""

HASHTAG_SENTIMENT = f"""
    SELECT tag, count(DISTINCT tweet_id) AS posts, count(DISTINCT user_id) AS authors,
           count(DISTINCT tweet_id) FILTER (sentiment = 'positive') AS positive_posts,
           count(DISTINCT tweet_id) FILTER (sentiment = 'negative') AS negative_posts,
           (positive_posts - negative_posts) / posts AS net_sentiment
    FROM {_TAG_USES} JOIN wh_tweets USING (tweet_id)
    GROUP BY tag
"""

TRENDING_HASHTAGS = f"""
    WITH daily AS (
        SELECT day, tag, count(*) AS posts
        FROM {_TAG_USES}
        JOIN (SELECT tweet_id, min(created_at)::DATE AS day FROM wh_tweets GROUP BY tweet_id) USING (tweet_id)
        GROUP BY ALL),
    lifted AS (
        SELECT today.*, coalesce(sum(earlier.posts), 0)::BIGINT AS prior_posts,
               7 * today.posts / (7 + prior_posts) AS lift
        FROM daily AS today
        LEFT JOIN daily AS earlier ON earlier.tag = today.tag AND today.day - earlier.day BETWEEN 1 AND 7
        GROUP BY today.day, today.tag, today.posts)
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY lift DESC, posts DESC, tag)::INT AS rank,
           tag, posts, prior_posts, lift
    FROM lifted QUALIFY rank <= 10
"""

HASHTAG_PAIRS = f"""
    WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS total FROM {_TAG_USES})
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.total AS posts_a, b.total AS posts_b,
           count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM uses AS a JOIN uses AS b ON a.tweet_id = b.tweet_id AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.total, b.total
    HAVING count(*) >= 2
"""

ENTITY_SENTIMENT_WEEKLY = """
    WITH weekly AS (
        SELECT type, annotation, date_trunc('week', created_at)::DATE AS week_start,
               count(DISTINCT tweet_id) AS posts,
               (count(DISTINCT tweet_id) FILTER (sentiment = 'positive')
                - count(DISTINCT tweet_id) FILTER (sentiment = 'negative')) / posts AS net_sentiment
        FROM wh_tweets JOIN wh_annotations USING (tweet_id)
        GROUP BY type, annotation, week_start)
    SELECT this.*, earlier.net_sentiment AS previous_net_sentiment
    FROM weekly AS this
    LEFT JOIN weekly AS earlier
      ON earlier.type = this.type AND earlier.annotation = this.annotation
     AND earlier.week_start = this.week_start - 7
"""

SEARCH_SHARE_OF_VOICE = """
    SELECT day, search_query, count(DISTINCT tweet_id) AS posts,
           count(DISTINCT tweet_id) FILTER (searches = 1) AS exclusive_posts, posts / max(day_posts) AS share
    FROM (SELECT *, count(DISTINCT search_query) OVER (PARTITION BY day, tweet_id) AS searches,
                 count(DISTINCT tweet_id) OVER (PARTITION BY day) AS day_posts
          FROM (SELECT created_at::DATE AS day, search_query, tweet_id FROM wh_tweets))
    GROUP BY day, search_query
"""

ROLLING_SENTIMENT = f"""
    SELECT search_query, hour_start, coalesce(hourly.records, 0) AS records,
           coalesce(sum(hourly.records) OVER day_before, 0)::BIGINT AS window_records,
           sum(positive_records - negative_records) OVER day_before
               / sum(hourly.records) OVER day_before AS mean_score
    FROM (SELECT search_query,
                 unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
          FROM {_HOURLY} GROUP BY search_query)
    LEFT JOIN {_HOURLY} AS hourly USING (search_query, hour_start)
    WINDOW day_before AS (PARTITION BY search_query ORDER BY hour_start ROWS 23 PRECEDING)
"""

NEGATIVE_SPIKES = f"""
    SELECT search_query, hour_start, records, negative_records,
           (sum(records) OVER week_before)::BIGINT AS prior_records,
           (sum(negative_records) OVER week_before)::BIGINT AS prior_negative
    FROM {_HOURLY}
    WINDOW week_before AS (PARTITION BY search_query ORDER BY hour_start
                           RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
    QUALIFY negative_records >= 3 AND prior_records > 0
        AND negative_records::HUGEINT * prior_records >= 2::HUGEINT * prior_negative * records
"""

SENTIMENT_TERMS = """
    WITH terms AS (
        SELECT sentiment, term, count(*) AS documents,
               (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS other_documents
        FROM (SELECT DISTINCT sentiment, text, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS term
              FROM wh_tweets WHERE language = 'en')
        GROUP BY sentiment, term)
    SELECT sentiment,
           row_number() OVER (PARTITION BY sentiment ORDER BY ratio DESC, documents DESC, term)::INT AS rank,
           term, documents, other_documents, ratio
    FROM (SELECT *, documents / (other_documents + 1) AS ratio FROM terms WHERE documents >= 5)
    QUALIFY rank <= 30
"""

USER_SENTIMENT_SHIFTS = """
    SELECT search_query, from_sentiment, sentiment AS to_sentiment, count(*) AS transitions,
           count(DISTINCT user_id) AS authors, avg(date_diff('second', from_time, created_at)) AS mean_gap_seconds
    FROM (SELECT *, lag(sentiment) OVER author AS from_sentiment, lag(created_at) OVER author AS from_time
          FROM (FROM wh_tweets QUALIFY row_number() OVER (
                    PARTITION BY search_query, user_id, tweet_id ORDER BY created_at, sentiment) = 1)
          WINDOW author AS (PARTITION BY search_query, user_id ORDER BY created_at, tweet_id))
    WHERE from_time IS NOT NULL
    GROUP BY ALL
"""

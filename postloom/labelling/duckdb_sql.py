"""DuckDB reference queries that the tests use to verify the output of the labelling jobs."""

from postloom.cleaning.duckdb_sql import API_POSTS, EXPORT_ROWS
from postloom.sources.schemas import LABEL_TASKS

_LABEL_COLUMNS = ", ".join(
    f"max(label) FILTER (task = '{task}') AS {task}" for task in LABEL_TASKS
)
_MARGIN_COLUMNS = ", ".join(
    f"max(margin) FILTER (task = '{task}') AS {task}_margin" for task in LABEL_TASKS
)

# Must follow a CTE named posts. Defines the CTEs ranked (all labels for each text) and text_labels.
LEXICON_LABELS = f"""
    texts AS (SELECT DISTINCT text FROM posts WHERE text IS NOT NULL),
    ranked AS (
        SELECT *, row_number() OVER best AS rank, score - lead(score) OVER best AS margin
        FROM (SELECT text, task, label, sum(weight)::BIGINT AS score
              FROM (SELECT text, lower(unnest(regexp_extract_all(text[1:512], '[A-Za-z]+') || [''])) AS token
                    FROM texts)
              JOIN label_lexicon USING (token) GROUP BY ALL)
        WINDOW best AS (PARTITION BY text, task ORDER BY score DESC, label)),
    text_labels AS (SELECT text, {_LABEL_COLUMNS}, {_MARGIN_COLUMNS} FROM ranked WHERE rank = 1 GROUP BY text)"""

API_TEXTS = f"""(
    SELECT tweet_id, min(text) AS text FROM {API_POSTS}
    WHERE language = 'en' AND tweet_id IS NOT NULL AND text IS NOT NULL GROUP BY tweet_id)"""

_WAREHOUSE_TEXTS = (
    "(SELECT tweet_id, min(text) AS text FROM wh_tweets GROUP BY tweet_id)"
)

LABEL_POSTS = f"""
    WITH posts AS {EXPORT_ROWS}, {LEXICON_LABELS}
    SELECT raw_id, status_id AS tweet_id, sentiment, emotion, topic, entity,
           coalesce(length(text) > 512, false) AS truncated
    FROM posts LEFT JOIN text_labels USING (text)
"""

LABEL_WHOLE_TEXTS = f"""
    WITH posts AS {EXPORT_ROWS}, {LEXICON_LABELS.replace("text[1:512]", "text")}
    SELECT raw_id, status_id AS tweet_id, sentiment, emotion, topic, entity
    FROM posts JOIN text_labels USING (text)
"""

LABEL_TASKS_MERGED = f"""
    WITH posts AS {API_TEXTS}, {LEXICON_LABELS}
    SELECT * EXCLUDE (text) FROM posts JOIN text_labels USING (text)
"""

LABEL_NEW_POSTS_ONLY = f"""
    WITH posts AS {API_TEXTS}, {LEXICON_LABELS}
    SELECT * FROM (
        SELECT tweet_id, sentiment, emotion, topic, entity, true AS reused
        FROM posts JOIN wh_tweets USING (tweet_id, text)
        UNION ALL
        SELECT tweet_id, sentiment, emotion, topic, entity, false FROM posts JOIN text_labels USING (text))
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY reused DESC, sentiment, emotion, topic, entity) = 1
"""

RELABEL_WAREHOUSE = f"""
    WITH posts AS (FROM wh_tweets), {LEXICON_LABELS}
    SELECT task, old_label, label AS new_label, count(*) AS records,
           count(*) / sum(count(*)) OVER (PARTITION BY task, old_label) AS share
    FROM (UNPIVOT posts ON sentiment, emotion, topic, entity INTO NAME task VALUE old_label)
    JOIN ranked USING (text, task)
    WHERE rank = 1
    GROUP BY task, old_label, label
"""

LEXICON_SENTIMENT_SCORE = f"""
    WITH posts AS (FROM {EXPORT_ROWS} WHERE text IS NOT NULL),
    hits AS (
        SELECT raw_id, polarity
        FROM (SELECT raw_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS token FROM posts)
        JOIN (SELECT token, sum(if(label = 'positive', weight, -weight)) AS polarity FROM label_lexicon
              WHERE task = 'sentiment' AND label IN ('positive', 'negative') GROUP BY token) USING (token))
    SELECT raw_id, status_id AS tweet_id, coalesce(sum(polarity), 0)::BIGINT AS score,
           count(polarity) AS matched,
           CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
    FROM posts LEFT JOIN hits USING (raw_id)
    GROUP BY raw_id, status_id
"""

MULTI_TOPIC_LABELS = f"""
    WITH posts AS {_WAREHOUSE_TEXTS}, {LEXICON_LABELS}
    SELECT tweet_id, label AS topic, score, rank::INT AS rank
    FROM posts JOIN ranked USING (text)
    WHERE task = 'topic'
    QUALIFY rank = 1 OR (score > 0 AND 2 * score >= max(score) OVER (PARTITION BY tweet_id))
"""

ENTITY_SPANS = f"""
    WITH runs AS (
        SELECT tweet_id, surface,
               sum(length(surface)) OVER (PARTITION BY tweet_id ORDER BY place)::INT AS end_pos
        FROM (SELECT tweet_id, generate_subscripts(found, 1) AS place, unnest(found) AS surface
              FROM (SELECT *, regexp_extract_all(text, '[A-Za-z]+|[^A-Za-z]+') AS found
                    FROM {_WAREHOUSE_TEXTS})))
    SELECT tweet_id, (end_pos - length(surface))::INT AS start_pos, end_pos, surface, entity
    FROM runs
    JOIN (SELECT token, first(label ORDER BY weight DESC, label) AS entity FROM label_lexicon
          WHERE task = 'entity' AND weight > 0 GROUP BY token) ON token = lower(surface)
    WHERE regexp_full_match(surface, '[A-Za-z]+')
"""

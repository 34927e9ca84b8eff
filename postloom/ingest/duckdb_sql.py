"""DuckDB reference queries for the ingest jobs. Tests compare job output against their results."""

from postloom.cleaning.duckdb_sql import API_ELEMENTS, EXPORT_ROWS

INCREMENTAL_SYNC = """
    SELECT collection_name, _airbyte_data_hash AS data_hash, _id AS raw_id, _airbyte_data.status_id,
           if(_airbyte_emitted_at < '2023-05-08', 1, 2) AS run_no
    FROM raw_dataset_rows
    QUALIFY row_number() OVER (PARTITION BY collection_name, data_hash ORDER BY run_no, raw_id) = 1
"""

RAW_CSV_EXPORT = f"""
    SELECT raw_id, position, _airbyte_emitted_at AS emitted_at, post.id AS tweet_id, post.text,
           post.public_metrics.like_count, list_transform(post.entities.hashtags, lambda h: h.tag) AS tags
    FROM {API_ELEMENTS} JOIN raw_api_pages ON _id = raw_id
"""

FIELD_DENSITY = """
    SELECT collection_name, field, count(*) AS row_count, count(value) AS filled,
           count(*) FILTER (value = '') AS empty_strings, count(DISTINCT value) AS distinct_values,
           count(value) / count(*) AS density
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT collection_name, _airbyte_data.* FROM raw_dataset_rows))
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE collection_name)))
    GROUP BY ALL
"""

KEYWORD_CANDIDATES = f"""
    WITH tokens AS (
        SELECT raw_id, status_id, user_id, generate_subscripts(found, 1) AS place, lower(unnest(found)) AS token
        FROM (SELECT *, regexp_extract_all(text, '[A-Za-z0-9]+') AS found FROM {EXPORT_ROWS})
        WHERE lang = 'en' AND status_id IS NOT NULL AND user_id IS NOT NULL),
    phrases AS (
        SELECT *, token || ' ' || lead(token) OVER post AS two,
               token || ' ' || lead(token) OVER post || ' ' || lead(token, 2) OVER post AS three
        FROM tokens WINDOW post AS (PARTITION BY raw_id ORDER BY place)),
    terms AS (
        SELECT words, term, count(DISTINCT user_id) AS authors, count(DISTINCT status_id) AS posts
        FROM (SELECT *, unnest([1, 2, 3]) AS words, unnest([token, two, three]) AS term FROM phrases)
        WHERE term IS NOT NULL GROUP BY ALL)
    SELECT words, row_number() OVER (PARTITION BY words ORDER BY authors DESC, posts DESC, term)::INT AS rank,
           term, authors, posts
    FROM terms QUALIFY rank <= 100
"""

KEYWORD_SUBSETS = f"""
    SELECT keyword AS search_query, status_id AS tweet_id, count(*) AS records,
           count(*) OVER (PARTITION BY status_id) AS subsets
    FROM {EXPORT_ROWS}
    JOIN (SELECT DISTINCT search_query AS keyword FROM search_configs) ON contains(text, keyword)
    WHERE status_id IS NOT NULL
    GROUP BY keyword, status_id
"""

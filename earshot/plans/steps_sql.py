"""DuckDB SQL equivalents of the queries in ``earshot.plans.steps``."""

from earshot.plans import dashboard_sql, feed_sql, service_sql
from earshot.plans.shared_sql import (
    ACTIVITY,
    PAGE_URL,
    RESPONSES,
    collapse_whitespace_sql,
    json_list,
    pivot_main_sources,
    strip_sql,
    words,
)

_COUNTS = """
counts AS (
    SELECT strftime(ts, '%Y-%m-%d') AS days, source, count(DISTINCT mention_id) AS mentions FROM mentions GROUP BY ALL
)"""

_WIDE = f"""{_COUNTS},
wide AS (
    SELECT days, {pivot_main_sources("NULL")},
           (sum(mentions) FILTER (source NOT IN ('TWITTER_GRID', 'INSTAGRAM_GRID', 'NEWS', 'BLOG', 'FORUM')))::BIGINT
               AS "OTHER SOURCES",
           sum(mentions)::BIGINT AS "ALL SOURCES"
    FROM counts GROUP BY days
)"""

_RESTORE_SOURCE_NAMES = "RENAME (TWITTER AS TWITTER_GRID, INSTAGRAM AS INSTAGRAM_GRID)"

TEXT_REVIEWS = "SELECT * FROM reviews WHERE NOT is_ratings_only"

FOR_PRODUCTS = "SELECT * FROM reviews WHERE product_id IN (SELECT product_id FROM products WHERE category = 'phone')"

IN_LOCALE = "SELECT * FROM reviews WHERE locale = 'en_US'"

PAGE_REQUESTS = f"""
SELECT *, unnest(range(0, greatest(total, 1), 30)) AS page_offset, 30 AS page_size FROM ({service_sql.TOTAL_RESULTS})
"""

REQUEST_URL = f"SELECT capture_id, {PAGE_URL} AS url FROM review_pages"

UNWRAP_JSONP = f"WITH {RESPONSES} SELECT capture_id, json FROM unwrapped"

PARSE_PAYLOAD = f"WITH {RESPONSES} SELECT capture_id, total AS total_results, n_rows::INT AS n_reviews FROM responses"

EXPLODE_REVIEWS = f"""
WITH {RESPONSES}
SELECT capture_id, total AS total_results, pos, review_id AS Id, ProductId, raw_title AS Title, raw_text AS ReviewText,
       raw_time AS SubmissionTime, UserNickname, raw_rating AS Rating, if(pos < 0, error, NULL) AS error
FROM checked
"""

CONCAT_PAGES = f"WITH {RESPONSES} SELECT product_id, crawl_id, review_id FROM listings"

LOOKUP_DEVICE = f"""
WITH {RESPONSES} SELECT capture_id, pos, ProductId, Device, if(Device IS NULL, error, NULL) AS error FROM checked
"""

REVIEW_TABLE = f"""
WITH {RESPONSES}
SELECT capture_id, pos, Device, Title, ReviewText, SubmissionTime, UserNickname, Rating, error FROM checked
"""

STRIP_TEXT = f"SELECT review_id, {strip_sql('title')} AS title FROM reviews"

COLLAPSE_WHITESPACE = f"SELECT review_id, {collapse_whitespace_sql('review_text')} AS review_text FROM reviews"

WRITTEN_DATE = f"""
WITH {RESPONSES} SELECT capture_id, pos, raw_time AS SubmissionTime, listings.SubmissionTime AS day FROM listings
"""

TO_INT = f"""
WITH {RESPONSES} SELECT capture_id, pos, raw_rating AS Rating, listings.Rating::BIGINT AS stars FROM listings
"""

EXPLODE_ACTIVITY = f"""
WITH {ACTIVITY}
SELECT run_id, source_pos, source, pos, ms AS epoch_ms, mentions,
       CASE WHEN source IS NULL THEN 'unnamed_source' WHEN ms IS NULL THEN 'undated_point'
            WHEN mentions IS NULL THEN 'bad_count' END AS error
FROM points
UNION ALL BY NAME
SELECT run_id, 'unreadable' AS error FROM runs WHERE {json_list("activity_json", "$.query1.sources")} IS NULL
"""

EPOCH_DAY = f"""
WITH {ACTIVITY}
SELECT run_id, source_pos, pos, ms AS epoch_ms, days
FROM points WHERE source NOTNULL AND ms NOTNULL AND mentions NOTNULL
"""

ALIGN_BY_POSITION = f"WITH {ACTIVITY} SELECT * FROM cells"

SENTIMENT_TABLE = dashboard_sql.SENTIMENT_EXPORT

IN_COUNTRY = "SELECT * FROM mentions WHERE country = 'USA'"

IN_LANGUAGE = "SELECT * FROM mentions WHERE lang = 'en'"

WITH_KEYWORD = (
    f"SELECT * FROM mentions WHERE list_contains({words('content')}, 'zelvano')"
)

TERM_WEIGHTS = feed_sql.word_cloud("posts")

PIVOT_SOURCES = (
    f'WITH {_WIDE} SELECT * EXCLUDE ("ALL SOURCES") {_RESTORE_SOURCE_NAMES} FROM wide'
)

ROW_TOTAL = f"WITH {_WIDE} SELECT * {_RESTORE_SOURCE_NAMES} FROM wide"

LABEL_SOURCES = f'WITH {_WIDE} SELECT * EXCLUDE ("OTHER SOURCES") FROM wide'

WRITE_CSV = """
SELECT * REPLACE (
    nullif(product_id, '') AS product_id, nullif(title, '') AS title, nullif(review_text, '') AS review_text,
    nullif(nickname, '') AS nickname, nullif(locale, '') AS locale
) FROM reviews
"""

WRITE_RUN = f"""
WITH {_COUNTS}
SELECT source, days, mentions, labelled, Positive, Neutral, Negative
FROM counts JOIN ({feed_sql.SENTIMENT_SHARES}) ON Sentiment = source
"""

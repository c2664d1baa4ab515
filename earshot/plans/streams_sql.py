"""DuckDB SQL queries that compute the final results of the jobs in ``earshot.plans.streams``."""

from earshot.plans.shared_sql import LABELLED, NEGATIVE, POSTS, RESPONSES, share

STREAM_REVIEW_INGEST = f"""
WITH {RESPONSES}
SELECT capture_id, pos, Device, Title, ReviewText, SubmissionTime, UserNickname, Rating
FROM listings WHERE error IS NULL
"""

STREAM_CRAWL_MONITOR = f"""
WITH {RESPONSES},
running AS (
    SELECT *, sum(n_rows) OVER (PARTITION BY product_id, crawl_id ORDER BY page_offset) AS so_far,
           max(total) FILTER (page_offset = 0) OVER (PARTITION BY product_id, crawl_id) AS opening
    FROM crawl_pages
),
crawls AS (SELECT product_id, crawl_id, count(*) FILTER (items IS NULL) AS failures FROM responses GROUP BY ALL)
SELECT product_id, crawl_id, count(n_rows) AS pages, coalesce(sum(n_rows), 0)::BIGINT AS collected, failures,
       max(opening) AS expected, min(page_offset) FILTER (so_far >= opening) AS reached_offset
FROM crawls LEFT JOIN running USING (product_id, crawl_id) GROUP BY ALL
"""

STREAM_RATING_BOARD = """
SELECT product_id, count(*) AS n, avg(rating) AS avg_rating, max(submitted_at) AS newest_at,
       list_avg(list(rating ORDER BY submitted_at DESC, review_id)[:30]) AS recent_avg
FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY product_id
"""

STREAM_UNANSWERED_REVIEWS = """
WITH bad AS (
    SELECT review_id, product_id, rating, submitted_at, submitted_at + INTERVAL 72 HOUR AS deadline
    FROM reviews WHERE rating IN (1, 2)
),
moments AS (SELECT submitted_at FROM reviews UNION ALL SELECT submitted_at FROM review_comments)
SELECT * FROM bad
WHERE deadline < (SELECT max(submitted_at) FROM moments) AND NOT EXISTS (
    SELECT 1 FROM review_comments c
    WHERE c.review_id = bad.review_id AND c.submitted_at BETWEEN bad.submitted_at AND deadline
)
"""

STREAM_DAILY_MENTIONS = """
SELECT ts::DATE AS day, source, count(DISTINCT mention_id) AS mentions
FROM mentions WHERE received_at <= ts + INTERVAL 24 HOUR GROUP BY ALL
"""

STREAM_SEARCH_ALERTS = f"""
WITH {POSTS}
SELECT search_id, mention_id, ts, source, username, authority
FROM matches WHERE sentiment = 'negative' AND authority >= 7
"""

STREAM_SENTIMENT_WINDOWS = f"""
WITH {POSTS}
SELECT time_bucket(INTERVAL 6 HOUR, ts) - to_hours(back) AS window_start, source, {LABELLED} AS labelled,
       {share("positive")} AS positive, {share("neutral")} AS neutral, {share("negative")} AS negative
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM posts) GROUP BY ALL HAVING labelled > 0
"""

STREAM_LATEST_MENTIONS = f"""
WITH {POSTS}
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY ts DESC, mention_id))::INT AS rank,
       mention_id, ts, username, content
FROM matches QUALIFY rank <= 20
"""

STREAM_POSTING_SESSIONS = f"""
WITH {POSTS},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY username ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM posts WHERE username NOTNULL
)
SELECT username, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS mentions, {NEGATIVE} AS negative
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY username ORDER BY ts) AS session FROM marked)
GROUP BY username, session
"""

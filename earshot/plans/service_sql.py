"""DuckDB SQL equivalents of the queries in ``earshot.plans.service``."""

from earshot.plans.shared_sql import IS_REQUESTED, PAGE_URL

_RECENCY_RANK = (
    "row_number() OVER (PARTITION BY product_id ORDER BY submitted_at DESC, review_id)"
)

_THREADS = """
threads AS (
    SELECT review_id, count(*) AS n_comments,
           array_to_string(list(comment_id ORDER BY submitted_at DESC, comment_id)[:3], ',') AS comment_ids,
           list(comment_text ORDER BY submitted_at DESC, comment_id)[1] AS newest_comment
    FROM (SELECT DISTINCT * FROM review_comments WHERE locale = 'en_US') GROUP BY review_id
)"""


def _review_stats_sql(condition: str) -> str:
    histogram = ", ".join(
        f"count(*) FILTER ({condition} AND rating = {stars}) AS n_{stars}"
        for stars in range(1, 6)
    )
    return f"""
        SELECT product_id, count(*) FILTER ({condition}) AS n, avg(rating) FILTER ({condition}) AS avg_rating,
               {histogram}
        FROM reviews GROUP BY product_id
    """


TOTAL_RESULTS = f"SELECT product_id, count(*) FILTER ({IS_REQUESTED}) AS total FROM reviews GROUP BY product_id"

PAGE_REQUEST_PLAN = f"""
WITH totals AS (
    SELECT product_id, coalesce(total, 0) AS total FROM products LEFT JOIN ({TOTAL_RESULTS}) USING (product_id)
)
SELECT product_id, page_offset, 30 AS page_size, total, {PAGE_URL} AS url
FROM (SELECT *, unnest(range(0, greatest(total, 1), 30)) AS page_offset FROM totals)
"""

REQUESTED_REVIEWS = f"""
SELECT review_id, product_id, title, review_text, submitted_at, nickname, rating
FROM reviews JOIN products USING (product_id) WHERE category = 'phone' AND {IS_REQUESTED}
"""

INCLUDE_ENTITIES = """
SELECT review_id, r.product_id, r.author_id, rating, a.author_id IS NOT NULL AS author_found, author_name,
       country AS author_country, p.product_id IS NOT NULL AS product_found, device, brand, category
FROM reviews r LEFT JOIN authors a ON a.author_id = r.author_id LEFT JOIN products p ON p.product_id = r.product_id
"""

TOP_COMMENTS = """
SELECT review_id, (row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC, comment_id))::INT AS rank,
       comment_id, submitted_at, comment_text, locale
FROM (SELECT DISTINCT * FROM review_comments) QUALIFY rank <= 3
"""

INCLUDE_COMMENTS = f"""
WITH {_THREADS}
SELECT review_id, product_id, coalesce(n_comments, 0) AS n_comments, coalesce(comment_ids, '') AS comment_ids,
       newest_comment
FROM reviews LEFT JOIN threads USING (review_id)
"""

REVIEW_STATS = _review_stats_sql("true")

FILTERED_REVIEW_STATS = _review_stats_sql(IS_REQUESTED)

NEWEST_FIRST = (
    f"SELECT review_id, product_id, submitted_at, {_RECENCY_RANK} AS seq FROM reviews"
)

REVIEW_PAGE = f"""
SELECT review_id, product_id, {_RECENCY_RANK} AS seq, submitted_at, title, rating
FROM reviews WHERE {IS_REQUESTED} QUALIFY seq BETWEEN 31 AND 60
"""

REVIEW_REQUEST_ANSWER = f"""
WITH {_THREADS},
listed AS (
    SELECT *, {_RECENCY_RANK} - 1 AS number, count(*) OVER (PARTITION BY product_id) AS total_results,
           avg(rating) OVER (PARTITION BY product_id) AS filtered_avg_rating
    FROM (SELECT *, avg(rating) OVER (PARTITION BY product_id) AS avg_rating FROM reviews) WHERE {IS_REQUESTED}
)
SELECT review_id, product_id, number // 30 * 30 AS page_offset, (number % 30)::INT AS pos, total_results, avg_rating,
       filtered_avg_rating, device, author_name, coalesce(comment_ids, '') AS comment_ids
FROM listed LEFT JOIN products USING (product_id) LEFT JOIN authors USING (author_id)
LEFT JOIN threads USING (review_id)
"""

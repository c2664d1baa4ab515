"""DuckDB SQL equivalents of the queries in ``earshot.plans.crawls``."""

from earshot.plans.shared_sql import RESPONSES

REVIEW_CRAWL_EXPORT = f"""
WITH RECURSIVE {RESPONSES},
walk AS (
    SELECT product_id, crawl_id, page_offset, capture_id, total, n_rows AS collected
    FROM crawl_pages WHERE page_offset = 0
    UNION ALL
    SELECT product_id, crawl_id, p.page_offset, p.capture_id, w.total, collected + n_rows
    FROM walk w JOIN crawl_pages p USING (product_id, crawl_id)
    WHERE collected < w.total AND p.page_offset = w.page_offset + 30
),
finished AS (
    SELECT capture_id FROM walk QUALIFY max(collected) OVER (PARTITION BY product_id, crawl_id) >= total
)
SELECT product_id, crawl_id, row_number() OVER (PARTITION BY product_id, crawl_id ORDER BY page_offset, pos) AS seq,
       Device, Title, ReviewText, SubmissionTime, UserNickname, Rating
FROM listings JOIN finished USING (capture_id)
QUALIFY count(error) OVER (PARTITION BY product_id, crawl_id) = 0
"""

REVIEW_QUARANTINE = f"""
WITH {RESPONSES} SELECT capture_id, pos, product_id, review_id, error FROM checked WHERE error IS NOT NULL
"""

FETCH_PAGES = """
WITH recordings AS (
    SELECT product_id, crawl_id, page_offset, list({'status': http_status, 'body': body} ORDER BY capture_id) AS takes
    FROM review_pages GROUP BY ALL
),
tries AS (
    SELECT *, unnest(takes[least(attempts, len(takes))]) FROM (SELECT *, unnest([1, 2, 3]) AS attempts FROM recordings)
)
SELECT product_id, crawl_id, page_offset, attempts, status AS http_status, if(ok, body, NULL) AS body,
       CASE WHEN ok THEN NULL WHEN status = 200 THEN 'no body'
            ELSE coalesce('status ' || status, 'no response') END AS error
FROM (SELECT *, coalesce(status = 200 AND body NOTNULL, false) AS ok FROM tries) WHERE ok OR attempts = 3
QUALIFY attempts = min(attempts) OVER (PARTITION BY product_id, crawl_id, page_offset)
"""

CRAWL_AUDIT = f"""
WITH {RESPONSES},
times AS (
    SELECT product_id, crawl_id, date_diff('microsecond', min(started_at), max(fetched_at)) / 1e6 AS elapsed_s
    FROM review_pages GROUP BY ALL
),
counts AS (
    SELECT product_id, crawl_id, first(total ORDER BY page_offset) AS expected, sum(n_rows)::BIGINT AS n
    FROM crawl_pages GROUP BY ALL
)
SELECT product_id, crawl_id, expected, coalesce(n, 0) AS collected, coalesce(n >= expected, false) AS complete,
       elapsed_s
FROM times LEFT JOIN counts USING (product_id, crawl_id)
"""

CRAWL_PROGRESS = f"""
WITH {RESPONSES}
SELECT product_id, crawl_id, page_offset, n_rows,
       (sum(n_rows) OVER (PARTITION BY product_id, crawl_id ORDER BY page_offset))::BIGINT AS running_rows, fetched_at
FROM crawl_pages
"""

CRAWL_RESUME_PLAN = f"""
WITH {RESPONSES},
missing AS (
    SELECT product_id, crawl_id, 0::BIGINT AS page_offset FROM review_pages
    UNION
    SELECT product_id, crawl_id, unnest(range(0, total, 30)) FROM crawl_pages WHERE page_offset = 0
    EXCEPT
    SELECT product_id, crawl_id, page_offset FROM crawl_pages
)
SELECT product_id, crawl_id, page_offset, count(capture_id) AS attempts,
       if(attempts = 0, 'never_requested', 'failed') AS reason, last(http_status ORDER BY capture_id) AS last_status
FROM missing LEFT JOIN review_pages USING (product_id, crawl_id, page_offset)
GROUP BY product_id, crawl_id, page_offset
"""

PAGING_DUPLICATES = f"""
WITH {RESPONSES}
SELECT product_id, crawl_id, review_id, count(*) AS copies, min(page_offset) AS first_offset,
       max(page_offset) AS last_offset
FROM page_listings WHERE review_id IS NOT NULL GROUP BY ALL HAVING copies > 1
"""

CRAWL_COVERAGE = f"""
WITH {RESPONSES},
latest AS (
    SELECT product_id, crawl_id, min(started_at) AS began_at FROM review_pages GROUP BY product_id, crawl_id
    QUALIFY crawl_id = max(crawl_id) OVER (PARTITION BY product_id)
),
seen AS (
    SELECT product_id, list_distinct(list(review_id)) AS seen_ids
    FROM page_listings JOIN latest USING (product_id, crawl_id) GROUP BY ALL
),
due AS (
    SELECT product_id, list(review_id::VARCHAR) AS due_ids FROM reviews JOIN latest USING (product_id)
    WHERE locale = 'en_US' AND NOT is_ratings_only AND submitted_at <= began_at GROUP BY ALL
)
SELECT product_id, crawl_id, coalesce(len(list_intersect(seen_ids, due_ids)), 0) AS matched,
       coalesce(len(due_ids), 0) - matched AS missed, coalesce(len(seen_ids), 0) - matched AS unexpected,
       matched / len(due_ids) AS coverage
FROM latest LEFT JOIN seen USING (product_id) LEFT JOIN due USING (product_id)
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH {RESPONSES},
members AS (
    SELECT *, unnest(json_keys(item)) AS field FROM (SELECT started_at, unnest(items) AS item FROM responses)
)
SELECT field,
       CASE json_type(item, '/' || field) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
       END AS json_type,
       count(*) AS n, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM members GROUP BY ALL
"""

REVIEW_UPSERT = f"""
WITH {RESPONSES}
SELECT review_id, ProductId AS product_id, Title AS title, ReviewText AS review_text, Rating AS rating,
       min(started_at) OVER (PARTITION BY review_id) AS first_seen, started_at AS last_seen
FROM listings WHERE review_id NOTNULL AND raw_title NOTNULL AND raw_text NOTNULL AND Rating NOTNULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY started_at DESC, capture_id DESC, pos DESC) = 1
"""

REVIEW_RATING_HISTORY = f"""
WITH {RESPONSES},
marked AS (
    SELECT *, Rating IS DISTINCT FROM lag(Rating) OVER (PARTITION BY review_id ORDER BY started_at, capture_id, pos)
              AS changed
    FROM listings WHERE review_id NOTNULL AND Rating NOTNULL
),
versioned AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY review_id ORDER BY started_at, capture_id, pos))::INT AS version
    FROM marked
)
SELECT review_id, version, min(Rating) AS rating, min(started_at) AS valid_from,
       lead(min(started_at)) OVER (PARTITION BY review_id ORDER BY version) AS valid_to, count(*) AS sightings
FROM versioned GROUP BY review_id, version
"""

RECRAWL_CHANGES = f"""
WITH {RESPONSES},
pairs AS (
    SELECT product_id, crawl_id, lag(crawl_id) OVER (PARTITION BY product_id ORDER BY crawl_id) AS previous_crawl_id
    FROM crawl_pages GROUP BY product_id, crawl_id HAVING sum(n_rows) >= max(total) FILTER (page_offset = 0)
    QUALIFY previous_crawl_id NOTNULL
),
firsts AS (
    SELECT product_id, crawl_id AS listed_in, review_id, to_json([raw_title, raw_text, Rating::VARCHAR]) AS content
    FROM page_listings WHERE review_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY product_id, crawl_id, review_id ORDER BY page_offset, pos) = 1
),
later AS (SELECT * FROM pairs JOIN firsts USING (product_id) WHERE listed_in = crawl_id),
earlier AS (SELECT * FROM pairs JOIN firsts USING (product_id) WHERE listed_in = previous_crawl_id)
SELECT product_id, crawl_id, review_id, previous_crawl_id,
       CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed' ELSE 'edited'
       END AS change
FROM later FULL JOIN earlier USING (product_id, crawl_id, review_id, previous_crawl_id)
WHERE later.content IS DISTINCT FROM earlier.content
"""

INCREMENTAL_REVIEW_CRAWL = f"""
WITH RECURSIVE {RESPONSES},
turns AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY crawl_id) AS turn
    FROM (SELECT DISTINCT product_id, crawl_id FROM review_pages)
),
listed AS MATERIALIZED (
    SELECT product_id, crawl_id, page_offset, total, n_rows, [item ->> 'Id' FOR item IN items] AS ids FROM crawl_pages
),
walk(product_id, turn, page_offset, expected, collected, stored, seen, outcome) AS (
    SELECT DISTINCT product_id, 0, 0::BIGINT, NULL::BIGINT, 0::BIGINT, []::VARCHAR[], []::VARCHAR[], 'exhausted'
    FROM turns
    UNION ALL
    SELECT product_id, turn, page_offset, if(page_offset = 0, total, expected) AS wanted, collected + n_rows,
           stored, list_distinct(list_concat(seen, ids)),
           CASE WHEN n_rows IS NULL OR wanted IS NULL THEN 'failed'
                WHEN list_has_any(ids, stored) THEN 'caught_up'
                WHEN n_rows = 0 OR collected + n_rows >= wanted THEN 'exhausted' END
    FROM (
        SELECT product_id, expected, turn + (outcome NOTNULL)::INT AS turn,
               if(outcome ISNULL, page_offset + 30, 0) AS page_offset, if(outcome ISNULL, collected, 0) AS collected,
               if(outcome IN ('caught_up', 'exhausted'), walk.seen, walk.stored) AS stored,
               if(outcome = 'failed', walk.stored, walk.seen) AS seen
        FROM walk
    ) JOIN turns USING (product_id, turn) LEFT JOIN listed USING (product_id, crawl_id, page_offset)
)
SELECT product_id, crawl_id, outcome, page_offset // 30 + 1 AS offsets,
       if(outcome = 'failed', 0, len(seen) - len(stored)) AS new_reviews, len(stored) + new_reviews AS stored_reviews
FROM walk JOIN turns USING (product_id, turn) WHERE outcome NOTNULL
"""

RECRAWL_SCHEDULE = f"""
WITH {RESPONSES},
totals AS (
    SELECT *, CASE WHEN json_valid(json) THEN json END -> '$.BatchedResults.q0.TotalResults' AS member
    FROM unwrapped WHERE page_offset = 0
),
readings AS (
    SELECT *, TRY_CAST(member AS BIGINT) AS total FROM totals WHERE json_type(member) IN ('BIGINT', 'UBIGINT')
    QUALIFY capture_id = max(capture_id) OVER (PARTITION BY product_id, crawl_id)
),
rises AS (
    SELECT *, total - lag(total) OVER (PARTITION BY product_id ORDER BY started_at, capture_id) AS rise FROM readings
),
grown AS (
    SELECT product_id, count(total) AS readings, last(total ORDER BY started_at, capture_id) AS last_total,
           max(started_at) AS last_read_at, coalesce(sum(rise) FILTER (rise > 0), 0)::BIGINT AS growth,
           date_diff('microsecond', min(started_at), max(started_at)) / 86400e6 AS span
    FROM products LEFT JOIN rises USING (product_id) GROUP BY ALL
)
SELECT * EXCLUDE (span),
       CASE WHEN readings < 2 THEN 1 WHEN growth = 0 THEN 30
            ELSE least(greatest(floor(span / growth), 1), 30) END::INT AS wait_days,
       last_read_at::DATE + wait_days AS next_crawl_on,
       next_crawl_on ISNULL OR next_crawl_on <= (SELECT max(started_at)::DATE FROM review_pages) AS due
FROM grown
"""

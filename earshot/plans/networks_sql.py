"""DuckDB SQL equivalents of the queries in ``earshot.plans.networks`` that have exact results."""

from earshot.plans.shared_sql import IS_TERM, POSTS

# Connected components: label each vertex with its lowest reachable vertex. ``links`` must hold both edge directions.
_COMPONENTS = """
reach AS (
    SELECT a AS id, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b
),
components AS (
    SELECT id, min(origin) AS lowest, count(*) OVER (PARTITION BY min(origin)) AS size FROM reach GROUP BY id
)"""

CONVERSATION_THREADS = """
WITH RECURSIVE posts AS (SELECT DISTINCT mention_id, reply_to FROM mentions),
traced AS (
    SELECT mention_id, mention_id AS root_id, 0 AS depth FROM posts
    WHERE reply_to IS NULL OR reply_to = mention_id OR reply_to NOT IN (SELECT mention_id FROM posts)
    UNION ALL
    SELECT p.mention_id, root_id, depth + 1 FROM traced t JOIN posts p ON p.reply_to = t.mention_id
    WHERE p.mention_id <> t.mention_id
)
SELECT mention_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM posts LEFT JOIN traced USING (mention_id)
"""

BUZZ_CLUSTERS = f"""
WITH RECURSIVE {POSTS},
terms AS (
    SELECT mention_id, token AS term, count(*) OVER (PARTITION BY token) AS n FROM post_tokens WHERE {IS_TERM}
),
links AS (
    SELECT x.term AS a, y.term AS b, x.n FROM terms x JOIN terms y USING (mention_id) WHERE x.term <> y.term
    GROUP BY x.term, y.term, x.n, y.n HAVING count(*) >= 3 AND 5 * count(*) >= x.n + y.n - count(*)
),
{_COMPONENTS}
SELECT DISTINCT id AS term, n, lowest AS cluster, size AS cluster_size FROM components JOIN links ON a = id
"""

REVIEWER_RINGS = f"""
WITH RECURSIVE votes AS (SELECT author_id, product_id, rating, submitted_at::DATE AS day FROM reviews),
links AS (
    SELECT x.author_id AS a, y.author_id AS b FROM votes x JOIN votes y USING (product_id, rating, day)
    WHERE a <> b GROUP BY a, b HAVING count(DISTINCT product_id) >= 2
),
{_COMPONENTS}
SELECT id AS author_id, count(*) AS links, lowest AS ring_id, size AS ring_size
FROM components JOIN links ON a = id GROUP BY ALL
"""

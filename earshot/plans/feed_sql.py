"""DuckDB SQL equivalents of the queries in ``earshot.plans.feed``."""

from earshot.plans.shared_sql import (
    IS_TERM,
    LABELLED,
    NEGATIVE,
    NET_SENTIMENT,
    POSTS,
    pivot_main_sources,
    share,
)

_SHARES = f"{share('positive')} AS Positive, {share('neutral')} AS Neutral, {share('negative')} AS Negative"


def word_cloud(cte_name: str) -> str:
    """Build the word cloud query for one of the CTEs defined in ``POSTS``."""
    return f"""
        WITH {POSTS}
        SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS rank, count(*) AS n,
               n / max(n) OVER () AS weight
        FROM (SELECT unnest(tokens) AS term FROM {cte_name}) WHERE {IS_TERM} GROUP BY term QUALIFY rank <= 100
    """


DAILY_SOURCE_TABLE = f"""
WITH {POSTS}
SELECT strftime(ts, '%Y-%m-%d') AS days, {pivot_main_sources("0")}, count(*) AS ALL_SOURCES
FROM (SELECT *, 1 AS mentions FROM posts) GROUP BY ALL
"""

DAILY_COUNTS = """
SELECT strftime(timezone('America/New_York', timezone('UTC', ts)), '%Y-%m-%d') AS days, source,
       count(DISTINCT mention_id) AS mentions
FROM mentions GROUP BY ALL
"""

SENTIMENT_SHARES = f"""
WITH {POSTS} SELECT source AS Sentiment, {LABELLED} AS labelled, {_SHARES} FROM posts GROUP BY source
"""

MENTION_SEARCH = f"WITH {POSTS} SELECT mention_id, ts, source, username, content, authority, sentiment FROM hits"

LATEST_MENTIONS = f"""
WITH {POSTS}
SELECT (row_number() OVER (ORDER BY ts DESC, mention_id))::INT AS rank, mention_id, username, content, country,
       authority::VARCHAR AS authority, strftime(ts, '%H:%M') AS time, strftime(ts, '%Y-%m-%d') AS date
FROM hits QUALIFY rank <= 100
"""

WORD_CLOUD_TERMS = word_cloud("hits")

BUZZ_GRAPH = f"""
WITH {POSTS},
terms AS (
    SELECT * FROM (SELECT mention_id, unnest(list_distinct(tokens)) AS term FROM hits)
    WHERE {IS_TERM} AND term <> 'zelvano'
),
nodes AS (SELECT term, count(*) AS n FROM terms GROUP BY term ORDER BY n DESC, term LIMIT 50),
found AS (SELECT * FROM terms JOIN nodes USING (term))
SELECT a.term AS term_a, b.term AS term_b, a.n AS n_a, b.n AS n_b, count(*) AS together,
       together / (n_a + n_b - together) AS strength
FROM found a JOIN found b USING (mention_id) WHERE a.term < b.term GROUP BY a.term, b.term, a.n, b.n
"""

SEARCH_REPORT = f"""
WITH {POSTS},
peaks AS (
    SELECT source, strftime(ts, '%Y-%m-%d') AS peak_day, count(*) AS peak_mentions FROM hits GROUP BY source, peak_day
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY peak_mentions DESC, peak_day) = 1
),
leaders AS (
    SELECT source, term AS top_term FROM (SELECT source, unnest(tokens) AS term FROM hits)
    WHERE {IS_TERM} AND term <> 'zelvano' GROUP BY source, term
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, term) = 1
)
SELECT source, count(*) AS mentions, peak_day, peak_mentions, {_SHARES},
       first(mention_id ORDER BY ts DESC, mention_id) AS latest_id, top_term
FROM hits JOIN peaks USING (source) LEFT JOIN leaders USING (source) GROUP BY ALL
"""

MENTION_GEOGRAPHY = f"""
WITH {POSTS}
SELECT coalesce(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country, count(*) AS mentions,
       count(*) / sum(count(*)) OVER () AS share, count(DISTINCT username) AS accounts, {NET_SENTIMENT} AS net_sentiment
FROM watched GROUP BY 1
"""

TOP_VOICES = f"""
WITH {POSTS},
voices AS (
    SELECT source, username, sum(coalesce(authority, 0))::BIGINT AS score, count(*) AS mentions, {NEGATIVE} AS negative
    FROM watched WHERE username NOTNULL GROUP BY ALL
)
SELECT source, username,
       (row_number() OVER (PARTITION BY source ORDER BY score DESC, mentions DESC, username))::INT AS rank,
       score, mentions, negative
FROM voices QUALIFY rank <= 20
"""

MENTION_ROLLUP = f"""
WITH {POSTS}
SELECT if(grouping(country), '-', 'c') || if(grouping(lang), '-', 'l') || if(grouping(source), '-', 's') AS level,
       country, lang, source, count(*) AS mentions, count(DISTINCT username) AS accounts, {NEGATIVE} AS negative
FROM posts GROUP BY CUBE (country, lang, source) HAVING count(*) > 0
"""

SAVED_SEARCH_ACTIVITY = f"""
WITH {POSTS}
SELECT search_id, ts::DATE AS day, source, count(*) AS mentions, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral, {NEGATIVE} AS negative
FROM matches GROUP BY ALL
"""

SAVED_SEARCH_WORD_CLOUDS = f"""
WITH {POSTS}
SELECT search_id, term, (row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, term))::INT AS rank,
       count(*) AS n, n / max(n) OVER (PARTITION BY search_id) AS weight
FROM (SELECT search_id, token, unnest(tokens) AS term FROM matches)
WHERE {IS_TERM} AND term <> token GROUP BY search_id, term QUALIFY rank <= 25
"""

MENTION_SPIKES = f"""
WITH daily AS (
    SELECT search_id, day, sum(mentions)::BIGINT AS n, sum(negative)::BIGINT AS negative,
           first(source ORDER BY mentions DESC, source) AS top_source
    FROM ({SAVED_SEARCH_ACTIVITY}) GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(n), 0) FROM daily b
        WHERE b.search_id = d.search_id AND b.day BETWEEN d.day - 7 AND d.day - 1
    ) AS earlier
    FROM daily d
)
SELECT search_id, day, n AS mentions, earlier / 7 AS baseline, negative, top_source
FROM compared WHERE n >= 10 AND 7 * n >= 2 * earlier AND day >= (SELECT min(ts)::DATE + 7 FROM mentions)
"""

TRENDING_TERMS = f"""
WITH {POSTS},
weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week, token AS term, count(*) AS n FROM post_tokens
    WHERE {IS_TERM} GROUP BY ALL
),
rising AS (
    SELECT w.*, coalesce(b.n, 0) AS previous, (w.n + 5) / (previous + 5) AS growth
    FROM weekly w LEFT JOIN weekly b ON b.term = w.term AND b.week = w.week - 7
    WHERE w.n > previous AND w.week > (SELECT date_trunc('week', min(ts)) FROM mentions)
)
SELECT week, term, (row_number() OVER (PARTITION BY week ORDER BY growth DESC, n DESC, term))::INT AS rank,
       n, previous, growth
FROM rising QUALIFY rank <= 20
"""

FEED_DELIVERY_HEALTH = """
SELECT source, date_trunc('week', ts)::DATE AS week, count(DISTINCT mention_id) AS mentions,
       count(*) - count(DISTINCT mention_id) AS repeats,
       count(DISTINCT mention_id) FILTER (received_at > ts + INTERVAL 24 HOUR) AS late,
       max(date_diff('microsecond', ts, received_at)) / 1e6 AS max_lag_s
FROM mentions GROUP BY ALL
"""

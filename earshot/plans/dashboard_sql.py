"""DuckDB SQL equivalents of the queries in ``earshot.plans.dashboard`` that do not require an HTML parser."""

from earshot.plans.shared_sql import (
    ACTIVITY,
    SHARES,
    entries,
    json_list,
    pivot_main_sources,
)

DAILY_MENTIONS_EXPORT = f"""
WITH {ACTIVITY}
SELECT run_id, pos, days, {pivot_main_sources("NULL")}, sum(mentions)::BIGINT AS ALL_SOURCES FROM cells GROUP BY ALL
"""

SENTIMENT_EXPORT = f"WITH {SHARES} SELECT run_id, pos, Sentiment, Positive, Neutral, Negative FROM shares"

DAILY_MENTIONS_BY_DATE = f"""
WITH {ACTIVITY}
SELECT run_id, days, {pivot_main_sources("0")}, sum(mentions)::BIGINT AS ALL_SOURCES
FROM points WHERE source NOTNULL AND ms NOTNULL AND mentions NOTNULL GROUP BY ALL
"""

ACTIVITY_MISALIGNMENT = f"""
WITH {ACTIVITY},
differing AS (
    SELECT run_id, p.source_pos, count(*) AS n FROM points p JOIN points f USING (run_id, pos)
    WHERE f.source_pos = 0 AND p.ms IS DISTINCT FROM f.ms GROUP BY ALL
),
firsts AS (SELECT run_id, len(items) AS length FROM series WHERE source_pos = 0)
SELECT run_id, source_pos, source, coalesce(n, 0) AS misplaced, greatest(len(items) - length, 0) AS dropped,
       greatest(length - len(items), 0) AS padded
FROM series JOIN firsts USING (run_id) LEFT JOIN differing USING (run_id, source_pos)
WHERE misplaced + dropped + padded > 0
"""

ACTIVITY_SERIES_MERGE = f"""
WITH {ACTIVITY}
SELECT search_id, source, ms AS epoch_ms, mentions, run_id
FROM points WHERE source NOTNULL AND ms NOTNULL AND mentions NOTNULL
QUALIFY row_number() OVER (
    PARTITION BY search_id, source, ms ORDER BY started_at DESC, run_id DESC, source_pos DESC, pos DESC
) = 1
"""

STACK_SEGMENTS = f"""
WITH {SHARES},
segments AS (
    SELECT run_id, pos, Sentiment, unnest([1, 2, 3]) AS place, unnest(['Positive', 'Neutral', 'Negative']) AS label,
           unnest([Positive, Neutral, Negative]) AS share
    FROM shares
)
SELECT run_id, pos, label, Sentiment, share,
       coalesce(sum(share) OVER (
           PARTITION BY run_id, pos ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ), 0) AS lo,
       lo + coalesce(share, 0) AS hi
FROM segments
"""

SENTIMENT_DRIFT = f"""
WITH {SHARES},
readings AS (
    SELECT run_id, Sentiment AS source, search_id, started_at,
           (Positive - Negative) / (Positive + Neutral + Negative) AS net
    FROM shares WHERE Sentiment NOTNULL AND Positive + Neutral + Negative > 0
    QUALIFY pos = min(pos) OVER (PARTITION BY run_id, Sentiment)
)
SELECT run_id, source, search_id, net, lag(run_id) OVER w AS previous_run_id, lag(net) OVER w AS previous_net
FROM readings WINDOW w AS (PARTITION BY search_id, source ORDER BY started_at, run_id)
"""

# The cells of the daily and sentiment files that ``dashboard_csv_delivery`` reads back.
DELIVERED_WIDGET_CELLS = f"""
WITH {ACTIVITY}, {SHARES},
records AS (
    SELECT run_id, 'daily' AS file, 0 AS record,
           ['days']
           || list(if(source IN ('TWITTER_GRID', 'INSTAGRAM_GRID'), source[:-6], source) ORDER BY source_pos)
           || ['ALL SOURCES'] AS texts,
           []::DOUBLE[] AS numbers
    FROM series GROUP BY run_id
    UNION ALL
    SELECT run_id, 'daily', pos + 1,
           [days] || list(mentions::VARCHAR ORDER BY source_pos) || [sum(mentions)::VARCHAR], []
    FROM cells GROUP BY run_id, pos, days
    UNION ALL
    SELECT run_id, 'sentiment', 0, ['Sentiment', 'Positive', 'Neutral', 'Negative'], []
    FROM runs WHERE {json_list("sentiment_json", "$.query1")} IS NOT NULL
    UNION ALL
    SELECT run_id, 'sentiment', pos + 1, [Sentiment, NULL, NULL, NULL], [NULL, Positive, Neutral, Negative] FROM shares
)
SELECT run_id, strftime(timezone(tz, timezone('UTC', started_at)), '%Y%m%d-%H%M%S') AS run_tag, file, record, col,
       if(numbers[col + 1] IS NULL, coalesce(text, ''), NULL) AS value, numbers[col + 1] AS share
FROM (SELECT *, {entries("texts", "col", "text")} FROM records) JOIN sound_runs USING (run_id) JOIN runs USING (run_id)
"""

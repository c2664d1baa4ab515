"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The SQL defines each query's expected result and is written for clarity rather than scalability.
"""

SPACE = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

IS_REQUESTED = "coalesce(locale = 'en_US' AND NOT is_ratings_only, false)"
LABELLED = "count(*) FILTER (sentiment IN ('positive', 'neutral', 'negative'))"
NEGATIVE = "count(*) FILTER (sentiment = 'negative')"
NET_SENTIMENT = (
    f"(count(*) FILTER (sentiment = 'positive') - {NEGATIVE}) / nullif({LABELLED}, 0)"
)


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def collapse_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({strip_sql(expr)}, '{SPACE}+', ' ', 'g')"


def words(expr: str) -> str:
    return rf"regexp_extract_all(lower({expr}), '[\p{{L}}\p{{N}}]+')"


def whole(expr: str) -> str:
    """Build SQL that casts a decimal string to BIGINT, truncating toward zero. Other strings yield null."""
    is_numeric = rf"regexp_full_match({expr}, ' *[+-]?\d+(\.\d+)? *')"
    return f"CASE WHEN {is_numeric} THEN trunc(TRY_CAST({expr} AS DOUBLE))::BIGINT END"


def share(label: str) -> str:
    return f"count(*) FILTER (sentiment = '{label}') / nullif({LABELLED}, 0)"


def json_list(json_expr: str, path: str) -> str:
    """Build SQL that extracts the array at ``path`` as a list, or null if the JSON is invalid or has no such array."""
    value_expr = f"(CASE WHEN json_valid({json_expr}) THEN {json_expr} END -> '{path}')"
    return (
        f"(CASE WHEN json_type({value_expr}) = 'ARRAY' THEN {value_expr} END)::JSON[]"
    )


def entries(list_expr: str, pos_alias: str, item_alias: str) -> str:
    """Build SELECT expressions that unnest a list with zero-based positions, like ``posexplode``."""
    return f"(generate_subscripts({list_expr}, 1) - 1)::INT AS {pos_alias}, unnest({list_expr}) AS {item_alias}"


PAGE_URL = """
    'https://reviews.example.com/batch.json?resource.q0=reviews&filter.q0=isratingsonly%3Aeq%3Afalse'
    || '&filter.q0=productid%3Aeq%3A'
    || replace(replace(replace(url_encode(product_id), '%20', '+'), '%2A', '*'), '~', '%7E')
    || '&filter.q0=contentlocale%3Aeq%3Aen_US&sort.q0=submissiontime%3Adesc&stats.q0=reviews'
    || '&filteredstats.q0=reviews&include.q0=authors%2Cproducts%2Ccomments'
    || '&filter_reviews.q0=contentlocale%3Aeq%3Aen_US&filter_reviewcomments.q0=contentlocale%3Aeq%3Aen_US'
    || '&filter_comments.q0=contentlocale%3Aeq%3Aen_US&limit.q0=30&offset.q0=' || page_offset
    || '&limit_comments.q0=3&callback=test'
"""

# responses: one row per capture, with its review list. listings: one row per review in a response, raw and cleaned.
RESPONSES = rf"""
unwrapped AS (
    SELECT *, regexp_replace(body, '(?s)^\s*[\w$.]+\s*\((.*)\)\s*;?\s*$', '\1') AS json FROM review_pages
),
responses AS (
    SELECT * EXCLUDE (json), {json_list("json", "$.BatchedResults.q0.Results")} AS items, len(items) AS n_rows,
           TRY_CAST(CASE WHEN json_valid(json) THEN json END ->> '$.BatchedResults.q0.TotalResults' AS BIGINT) AS total
    FROM unwrapped
),
crawl_pages AS (
    SELECT * FROM responses WHERE items IS NOT NULL
    QUALIFY capture_id = max(capture_id) OVER (PARTITION BY product_id, crawl_id, page_offset)
),
raw_listings AS (
    SELECT * EXCLUDE (item), item ->> 'Id' AS review_id, item ->> 'ProductId' AS ProductId,
           item ->> 'Title' AS raw_title, item ->> 'ReviewText' AS raw_text, item ->> 'SubmissionTime' AS raw_time,
           item ->> 'UserNickname' AS UserNickname, item ->> 'Rating' AS raw_rating
    FROM (
        SELECT capture_id, product_id, crawl_id, page_offset, started_at, total, {entries("items", "pos", "item")}
        FROM responses
    )
),
listings AS (
    SELECT l.*, p.device AS Device, {strip_sql("raw_title")} AS Title, {collapse_whitespace_sql("raw_text")} AS ReviewText,
           TRY_CAST(regexp_extract(raw_time, '^\d{{4}}-\d\d-\d\d') AS DATE) AS SubmissionTime,
           ({whole("raw_rating")})::INT AS Rating,
           CASE WHEN p.product_id IS NULL THEN 'unknown_product' WHEN raw_title IS NULL THEN 'null_title'
                WHEN raw_text IS NULL THEN 'null_text' WHEN SubmissionTime IS NULL THEN 'bad_date'
                WHEN Rating IS NULL THEN 'bad_rating' END AS error
    FROM raw_listings l LEFT JOIN products p ON p.product_id = l.ProductId
),
page_listings AS (SELECT * FROM listings WHERE capture_id IN (SELECT capture_id FROM crawl_pages)),
checked AS (
    SELECT * FROM listings
    UNION ALL BY NAME
    SELECT capture_id, product_id, total, -1 AS pos, if(body IS NULL, 'no_body', 'unreadable') AS error
    FROM responses WHERE items IS NULL
)"""

# series, points: parsed activity widgets. sound_runs: runs valid for positional alignment. cells: the aligned values.
ACTIVITY = f"""
runs AS (
    SELECT * REPLACE (if(tz IN (SELECT name FROM pg_timezone_names()), tz, 'UTC') AS tz) FROM dashboard_runs
),
series AS (
    SELECT * EXCLUDE (item), item ->> 'source' AS source, coalesce({json_list("item", "$.mentions")}, []) AS items
    FROM (
        SELECT run_id, search_id, started_at, tz,
               {entries(json_list("activity_json", "$.query1.sources"), "source_pos", "item")}
        FROM runs
    )
),
points AS (
    SELECT * EXCLUDE (item), TRY_CAST(item ->> 'dateTime' AS BIGINT) AS ms, {whole("(item ->> 'mention')")} AS mentions,
           strftime(timezone(tz, to_timestamp(ms / 1000)), '%Y-%m-%d') AS days
    FROM (SELECT * EXCLUDE (items), {entries("items", "pos", "item")} FROM series)
),
sound_runs AS (
    SELECT run_id FROM series GROUP BY run_id
    HAVING count(DISTINCT source) = count(*) AND arg_min(len(items), source_pos) > 0
    EXCEPT
    SELECT run_id FROM points WHERE mentions IS NULL OR source_pos = 0 AND ms IS NULL
),
cells AS (
    SELECT f.run_id, f.pos, f.days, s.source_pos, s.source, p.mentions
    FROM points f JOIN sound_runs USING (run_id) JOIN series s USING (run_id)
    LEFT JOIN points p ON p.run_id = f.run_id AND p.source_pos = s.source_pos AND p.pos = f.pos
    WHERE f.source_pos = 0
)"""


def _number(field: str) -> str:
    is_numeric = f"json_type(item -> '{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_numeric} THEN (item ->> '{field}')::DOUBLE END"


# shares: rows parsed from the sentiment widgets.
SHARES = f"""
shares AS (
    SELECT * EXCLUDE (item), item ->> 'searchSource' AS Sentiment, {_number("posTotalPerDecimal")} AS Positive,
           {_number("neuTotalPerDecimal")} AS Neutral, {_number("negTotalPerDecimal")} AS Negative
    FROM (
        SELECT run_id, search_id, started_at, {entries(json_list("sentiment_json", "$.query1"), "pos", "item")}
        FROM dashboard_runs
    )
)"""

# posts: deduplicated mentions. hits: posts matching the watched search. matches: posts matching each saved search.
POSTS = f"""
posts AS (SELECT *, {words("content")} AS tokens FROM (SELECT DISTINCT * FROM mentions)),
watched AS (SELECT * FROM posts WHERE list_contains(tokens, 'zelvano')),
hits AS (SELECT * FROM watched WHERE country = 'USA' AND lang = 'en'),
post_tokens AS (SELECT *, unnest(list_distinct(tokens)) AS token FROM posts),
matches AS (
    SELECT s.search_id, p.* FROM post_tokens p JOIN saved_searches s ON token = lower(keyword)
    WHERE (s.country IS NULL OR s.country = p.country) AND (s.lang IS NULL OR s.lang = p.lang)
)"""

IS_TERM = "term NOT IN (SELECT word FROM stop_words)"


def pivot_main_sources(fill_value: str) -> str:
    """Build SELECT expressions that pivot ``mentions`` by main source, replacing nulls with ``fill_value``."""
    return f"""
        coalesce(sum(mentions) FILTER (source = 'TWITTER_GRID'), {fill_value})::BIGINT AS TWITTER,
        coalesce(sum(mentions) FILTER (source = 'INSTAGRAM_GRID'), {fill_value})::BIGINT AS INSTAGRAM,
        coalesce(sum(mentions) FILTER (source = 'NEWS'), {fill_value})::BIGINT AS NEWS,
        coalesce(sum(mentions) FILTER (source = 'BLOG'), {fill_value})::BIGINT AS BLOG,
        coalesce(sum(mentions) FILTER (source = 'FORUM'), {fill_value})::BIGINT AS FORUM
    """

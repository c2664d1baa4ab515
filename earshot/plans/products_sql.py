"""DuckDB SQL equivalents of the queries in ``earshot.plans.products``."""

from earshot.plans.shared_sql import IS_TERM, NET_SENTIMENT, POSTS, words

_RATED = "rated AS (SELECT *, submitted_at::DATE AS day FROM reviews WHERE rating BETWEEN 1 AND 5)"

BRAND_POSTS = f"""{POSTS},
brand_posts AS (SELECT *, token AS brand FROM post_tokens WHERE token IN (SELECT lower(brand) FROM products))"""

RATING_TREND = f"""
WITH {_RATED},
months AS (
    SELECT product_id,
           unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))::DATE AS month
    FROM rated GROUP BY product_id
)
SELECT product_id, month, count(*) FILTER (day >= month) AS n, avg(rating) FILTER (day >= month) AS avg_rating,
       count(*) AS n_to_date, avg(rating) AS avg_to_date
FROM months JOIN rated USING (product_id) WHERE day <= last_day(month) GROUP BY ALL
"""

PRODUCT_LEADERBOARD = f"""
WITH {_RATED},
scored AS (
    SELECT product_id, category, device, count(*) AS n, (sum(rating) + 30) / (count(*) + 10) AS score
    FROM rated JOIN products USING (product_id) WHERE category NOTNULL GROUP BY ALL
)
SELECT product_id, category,
       (row_number() OVER (PARTITION BY category ORDER BY score DESC, n DESC, product_id))::INT AS rank,
       device, n, score
FROM scored QUALIFY rank <= 10
"""

COMPLAINT_TERMS = f"""
WITH decided AS (
    SELECT product_id, rating < 3 AS is_bad, list_distinct({words("review_text")}) AS terms,
           count(*) FILTER (rating < 3) OVER (PARTITION BY product_id) AS bad,
           count(*) FILTER (rating > 3) OVER (PARTITION BY product_id) AS good
    FROM reviews WHERE locale = 'en_US' AND review_text NOTNULL AND rating IN (1, 2, 4, 5)
),
counts AS (
    SELECT product_id, term, count(*) FILTER (is_bad) AS n_bad, count(*) FILTER (NOT is_bad) AS n_good,
           ((n_bad + 1) * (good + 2)) / ((n_good + 1) * (bad + 2)) AS lift
    FROM (SELECT *, unnest(terms) AS term FROM decided) WHERE {IS_TERM} GROUP BY product_id, term, bad, good
)
SELECT product_id, term,
       (row_number() OVER (PARTITION BY product_id ORDER BY lift DESC, n_bad DESC, term))::INT AS rank,
       n_bad, n_good, lift
FROM counts WHERE n_bad >= 3 AND lift > 1 QUALIFY rank <= 10
"""

REVIEW_BURSTS = f"""
WITH {_RATED},
daily AS (SELECT product_id, day, count(*) AS n, avg(rating) AS avg_rating FROM rated GROUP BY ALL HAVING n >= 5)
SELECT d.product_id, d.day, n, count(rating) AS n_before, avg_rating, avg(rating) AS avg_before
FROM daily d LEFT JOIN rated r ON r.product_id = d.product_id AND r.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY d.product_id, d.day, n, avg_rating HAVING 7 * n >= n_before
"""

RESUBMITTED_REVIEWS = """
SELECT review_id, product_id, author_id, first_value(review_id) OVER same AS original_id,
       date_diff('microsecond', first_value(submitted_at) OVER same, submitted_at) / 1e6 AS delay_s
FROM reviews WHERE author_id NOTNULL
WINDOW same AS (PARTITION BY product_id, author_id, rating, title, review_text ORDER BY submitted_at, review_id)
QUALIFY review_id <> original_id
"""

COMMENT_RESPONSE_TIMES = """
WITH waits AS (
    SELECT product_id, (
        SELECT date_diff('microsecond', r.submitted_at, min(c.submitted_at)) / 1e6 FROM review_comments c
        WHERE c.review_id = r.review_id AND c.submitted_at >= r.submitted_at
          AND coalesce(c.author_id <> r.author_id, true)
    ) AS wait_s
    FROM reviews r
)
SELECT product_id, count(*) AS n_reviews, count(wait_s) AS n_answered, median(wait_s) AS median_wait_s,
       max(wait_s) AS max_wait_s
FROM waits GROUP BY product_id
"""

SHARE_OF_VOICE = f"""
WITH {BRAND_POSTS}
SELECT *, mentions / sum(mentions) OVER (PARTITION BY week) AS share,
       (rank() OVER (PARTITION BY week ORDER BY mentions DESC))::INT AS rank
FROM (SELECT date_trunc('week', ts)::DATE AS week, brand, count(*) AS mentions FROM brand_posts GROUP BY ALL)
"""

NET_SENTIMENT_TREND = f"""
WITH {BRAND_POSTS},
calendar AS (
    SELECT brand, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM brand_posts GROUP BY brand
),
daily AS (SELECT brand, ts::DATE AS day, count(*) AS n, {NET_SENTIMENT} AS net FROM brand_posts GROUP BY ALL),
weekly AS (
    SELECT brand, day, {NET_SENTIMENT} AS net_7d FROM calendar JOIN brand_posts USING (brand)
    WHERE ts::DATE BETWEEN day - 6 AND day GROUP BY ALL
)
SELECT brand, day, coalesce(n, 0) AS mentions, net, net_7d
FROM calendar LEFT JOIN daily USING (brand, day) LEFT JOIN weekly USING (brand, day)
"""

DEVICE_SCORECARD = f"""
WITH {POSTS}, {_RATED},
stars AS (SELECT product_id, count(*) AS n, avg(rating) AS avg_rating FROM rated GROUP BY ALL),
talk AS (SELECT token, count(*) AS n, {NET_SENTIMENT} AS net_sentiment FROM post_tokens GROUP BY ALL)
SELECT product_id, device, coalesce(stars.n, 0) AS n_reviews, avg_rating, coalesce(talk.n, 0) AS n_mentions,
       net_sentiment
FROM products LEFT JOIN stars USING (product_id) LEFT JOIN talk ON token = lower(model)
"""

BUZZ_BEFORE_REVIEWS = f"""
WITH {POSTS}
SELECT review_id, product_id, rating, count(*) FILTER (ts >= submitted_at - INTERVAL 168 HOUR) AS mentions_7d,
       count(*) FILTER (ts >= submitted_at - INTERVAL 168 HOUR AND sentiment = 'negative') AS negative_7d,
       max(ts) AS last_mention_at
FROM reviews LEFT JOIN products USING (product_id) LEFT JOIN post_tokens ON token = lower(model) AND ts < submitted_at
GROUP BY ALL
"""

REVIEW_SEARCH_INDEX = f"""
WITH postings AS (
    SELECT review_id, product_id, term, count(*) AS f
    FROM (SELECT *, unnest(list_concat({words("title")}, {words("review_text")})) AS term FROM reviews)
    WHERE {IS_TERM} GROUP BY ALL
),
lengths AS (SELECT review_id, sum(f) AS length FROM postings GROUP BY ALL),
totals AS (SELECT count(*) AS n_reviews, avg(length) AS mean_length FROM lengths),
holders AS (SELECT term, count(*) AS n FROM postings GROUP BY ALL),
asked AS (SELECT DISTINCT search_id, unnest({words("keyword")}) AS term FROM saved_searches),
matches AS (
    SELECT search_id, review_id, product_id,
           sum(ln(1 + (n_reviews - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)) AS score
    FROM asked JOIN postings USING (term) JOIN holders USING (term) JOIN lengths USING (review_id), totals
    GROUP BY ALL
)
SELECT search_id, review_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, review_id)::INT AS rank,
       product_id, score, count(*) OVER (PARTITION BY search_id) AS total_hits
FROM matches QUALIFY rank <= 30
"""

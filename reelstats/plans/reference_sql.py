"""Reference SQL for queries whose result is fully fixed by their rules.

Each constant is a single statement over the project tables registered as
views under their own names (ratings, films, rating_lines, film_lines). The
statements are written for a plain SQL engine (they run in DuckDB) and serve
as independent checks of the Spark jobs: same rules, expressed row by row
with ordinary windows and joins instead of the skew-safe plans.
"""

from __future__ import annotations

# Cleaned log → current ratings → rated rows, shared by most statements.
_BASE = """
clean_log AS (
  SELECT DISTINCT rating_id, user_id, movie_id, rating, epoch_s, loaded_at
  FROM ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND epoch_s >= 788918400 AND epoch_s < 1262304000
    AND movie_id IN (SELECT movie_id FROM films)
),
current_r AS (
  SELECT rating_id, user_id, movie_id, rating, epoch_s, n_ratings FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY epoch_s DESC, rating_id DESC) AS rn,
           count(*) OVER (PARTITION BY user_id, movie_id) AS n_ratings
    FROM clean_log) WHERE rn = 1
),
rated AS (
  SELECT c.rating_id, c.user_id, c.movie_id, c.rating, c.epoch_s,
         make_timestamp(c.epoch_s * 1000000) AS ts, f.title, f.genres
  FROM current_r c JOIN films f USING (movie_id)
),
film_parsed AS (
  SELECT movie_id,
         regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS t,
         list_filter(coalesce(string_split(genres, '|'), []), lambda x: x <> '') AS parts
  FROM films
),
film_attrs AS (
  SELECT movie_id,
         CASE WHEN regexp_matches(t, '(?s)^(.*) \\((\\d{4})\\)$')
              THEN regexp_extract(t, '(?s)^(.*) \\((\\d{4})\\)$', 1) ELSE t END AS name,
         CASE WHEN regexp_matches(t, '(?s)^(.*) \\((\\d{4})\\)$')
              THEN CAST(regexp_extract(t, '(?s)^(.*) \\((\\d{4})\\)$', 2) AS INTEGER) END
           AS release_year,
         len(parts) AS n_genres,
         coalesce(parts[1], 'None') AS genre_1, coalesce(parts[2], 'None') AS genre_2,
         coalesce(parts[3], 'None') AS genre_3, coalesce(parts[4], 'None') AS genre_4,
         coalesce(parts[5], 'None') AS genre_5, coalesce(parts[6], 'None') AS genre_6,
         coalesce(parts[7], 'None') AS genre_7, coalesce(parts[8], 'None') AS genre_8
  FROM film_parsed
),
rated_cal AS (
  SELECT r.*, date '1970-01-01' + CAST(floor(r.epoch_s / 86400) AS INTEGER) AS d,
         CAST(floor((r.epoch_s % 86400) / 3600) AS INTEGER) AS hour
  FROM rated r
),
clean_rows AS (
  SELECT r.rating_id, r.user_id, r.movie_id, r.rating, r.ts, a.name, a.release_year,
         CAST(year(r.d) - a.release_year AS INTEGER) AS film_age,
         a.genre_1, a.genre_2, a.genre_3, a.genre_4, a.genre_5, a.genre_6, a.genre_7, a.genre_8,
         CAST(year(r.d) AS INTEGER) AS year, CAST(month(r.d) AS INTEGER) AS month,
         CAST(day(r.d) AS INTEGER) AS day, CAST(dayofyear(r.d) AS INTEGER) AS day_of_year,
         CAST(isodow(r.d) AS INTEGER) AS weekday, r.hour,
         row_number() OVER (PARTITION BY r.user_id ORDER BY r.epoch_s, r.rating_id) - 1
           AS user_reviews,
         row_number() OVER (PARTITION BY r.movie_id ORDER BY r.epoch_s, r.rating_id) - 1
           AS movie_reviews
  FROM rated_cal r LEFT JOIN film_attrs a USING (movie_id)
),
user_types AS (
  SELECT user_id, CASE WHEN count(*) FILTER (WHERE film_age < 0) > 0
                       THEN 'Critic' ELSE 'Regular' END AS user_type,
         count(*) FILTER (WHERE film_age < 0) AS n_early
  FROM clean_rows GROUP BY user_id
)
"""


def _with(body: str) -> str:
    return "WITH" + _BASE + body


CLEAN_RATING_LOG = _with("SELECT rating_id, user_id, movie_id, rating, epoch_s, loaded_at "
                         "FROM clean_log")

CURRENT_RATINGS = _with("SELECT * FROM current_r")

RATED_ROWS = _with("SELECT rating_id, user_id, movie_id, rating, ts, title, genres FROM rated")

TITLE_YEAR_PARSE = _with("""
SELECT movie_id, name, release_year,
       regexp_matches(t, '(?s)^(.*) \\((\\d{4})\\)$') AS matched
FROM film_attrs JOIN film_parsed USING (movie_id)""")

GENRE_COLUMNS = _with("""
SELECT movie_id, CAST(n_genres AS INTEGER) AS n_genres, genre_1, genre_2, genre_3, genre_4,
       genre_5, genre_6, genre_7, genre_8 FROM film_attrs""")

CALENDAR_PARTS = _with("""
SELECT rating_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(date_diff('day', CAST(date_trunc('quarter', d) AS DATE), d) + 1 AS INTEGER)
         AS day_of_quarter,
       CAST(isodow(d) AS INTEGER) AS weekday, dayname(d) AS weekday_name, hour,
       CAST(floor((epoch_s % 3600) / 60) AS INTEGER) AS minute,
       CAST(epoch_s % 60 AS INTEGER) AS second, d AS date
FROM rated_cal""")

PRIOR_COUNTS = _with("SELECT rating_id, user_reviews, movie_reviews FROM clean_rows")

CLEAN_ROWS = _with("SELECT * FROM clean_rows")

EARLY_REVIEWER_FLAG = _with("SELECT user_id, user_type, n_early FROM user_types")

NEGATIVE_AGE_AUDIT = _with("""
SELECT 'age' AS dimension, CAST(film_age AS VARCHAR) AS value, NULL AS name, count(*) AS n
FROM clean_rows WHERE film_age < 0 GROUP BY film_age
UNION ALL
SELECT 'user', CAST(user_id AS VARCHAR), NULL, count(*)
FROM clean_rows WHERE film_age < 0 GROUP BY user_id
UNION ALL
SELECT 'film', CAST(movie_id AS VARCHAR), max(name), count(*)
FROM clean_rows WHERE film_age < 0 GROUP BY movie_id""")

EARLY_REVIEWER_SHARE_BY_YEAR = _with("""
SELECT year, user_type, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM clean_rows JOIN user_types USING (user_id) GROUP BY year, user_type""")

_BATCH = """
SELECT {key}, 'y' AS level, year, NULL::INTEGER AS month, NULL::INTEGER AS day,
       NULL::INTEGER AS hour, count(*) AS n FROM b GROUP BY {key}, year
UNION ALL SELECT {key}, 'ym', year, month, NULL, NULL, count(*) FROM b
  GROUP BY {key}, year, month
UNION ALL SELECT {key}, 'ymd', year, month, day, NULL, count(*) FROM b
  GROUP BY {key}, year, month, day
UNION ALL SELECT {key}, 'ymdh', year, month, day, hour, count(*) FROM b
  GROUP BY {key}, year, month, day, hour"""

_BATCH_ROWS = """, b AS (
  SELECT user_id, movie_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, hour FROM rated_cal)
"""

USER_BATCH_COUNTS = _with(_BATCH_ROWS + _BATCH.format(key="user_id"))

FILM_BATCH_COUNTS = _with(_BATCH_ROWS + _BATCH.format(key="movie_id"))

USER_DAILY_RUNNING = _with(""", per AS (
  SELECT user_id, d, count(*) AS user_reviews_day FROM rated_cal GROUP BY user_id, d),
acc AS (
  SELECT *, coalesce(sum(user_reviews_day) OVER (PARTITION BY user_id ORDER BY d
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS user_reviews_day_accumulated FROM per)
SELECT rating_id, user_reviews_day, CAST(user_reviews_day_accumulated AS BIGINT)
       AS user_reviews_day_accumulated
FROM rated_cal JOIN acc USING (user_id, d)""")

FILM_MONTHLY_RUNNING = _with(""", m AS (
  SELECT rating_id, movie_id, year(d) AS y, month(d) AS mo FROM rated_cal),
per AS (SELECT movie_id, y, mo, count(*) AS movie_reviews_year_month FROM m
        GROUP BY movie_id, y, mo),
acc AS (
  SELECT *, coalesce(sum(movie_reviews_year_month) OVER (PARTITION BY movie_id
            ORDER BY y, mo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS movie_reviews_day_accumulated FROM per)
SELECT rating_id, movie_reviews_year_month,
       CAST(movie_reviews_day_accumulated AS BIGINT) AS movie_reviews_day_accumulated
FROM m JOIN acc USING (movie_id, y, mo)""")

GENRE_LEVEL_SHARES = _with(""", long AS (
  SELECT 1 AS position, genre_1 AS level FROM film_attrs
  UNION ALL SELECT 2, genre_2 FROM film_attrs UNION ALL SELECT 3, genre_3 FROM film_attrs
  UNION ALL SELECT 4, genre_4 FROM film_attrs UNION ALL SELECT 5, genre_5 FROM film_attrs
  UNION ALL SELECT 6, genre_6 FROM film_attrs UNION ALL SELECT 7, genre_7 FROM film_attrs
  UNION ALL SELECT 8, genre_8 FROM film_attrs)
SELECT position, level, count(*) AS n,
       count(*) / (SELECT count(*) FROM films) AS share
FROM long GROUP BY position, level""")

_WORDS = """, w AS (
  SELECT movie_id,
         regexp_extract_all(name, '[\\p{L}\\p{N}]+(?:[''’][\\p{L}\\p{N}]+)*') AS ws
  FROM film_attrs),
words AS (
  SELECT movie_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS position,
         unnest(ws) AS word FROM w)
"""

TITLE_WORDS = _with(_WORDS + "SELECT movie_id, position, word FROM words")

WORD_FREQUENCY_SUMMARY = _with(_WORDS + """, c AS (SELECT word, count(*) AS c FROM words
                                                 GROUP BY word),
k AS (SELECT c, count(*) AS k FROM c GROUP BY c)
SELECT count(*) AS n_words, avg(c) AS mean, stddev_samp(c) AS sd,
       quantile_cont(c, 0.5) AS median,
       (SELECT c FROM k ORDER BY k DESC, c ASC LIMIT 1) AS mode,
       min(c) AS min, max(c) AS max FROM c""")

COLUMN_PROFILE = _with("""
SELECT 'rating_id' AS column_name, 'bigint' AS data_type, count(DISTINCT rating_id) AS n_distinct,
       count(*) FILTER (WHERE rating_id IS NULL) AS n_null, count(*) AS n_rows FROM rated
UNION ALL SELECT 'user_id', 'bigint', count(DISTINCT user_id),
       count(*) FILTER (WHERE user_id IS NULL), count(*) FROM rated
UNION ALL SELECT 'movie_id', 'bigint', count(DISTINCT movie_id),
       count(*) FILTER (WHERE movie_id IS NULL), count(*) FROM rated
UNION ALL SELECT 'rating', 'double', count(DISTINCT rating),
       count(*) FILTER (WHERE rating IS NULL), count(*) FROM rated
UNION ALL SELECT 'ts', 'timestamp', count(DISTINCT ts),
       count(*) FILTER (WHERE ts IS NULL), count(*) FROM rated
UNION ALL SELECT 'title', 'string', count(DISTINCT title),
       count(*) FILTER (WHERE title IS NULL), count(*) FROM rated
UNION ALL SELECT 'genres', 'string', count(DISTINCT genres),
       count(*) FILTER (WHERE genres IS NULL), count(*) FROM rated""")

RAW_NULL_PROFILE = """
SELECT 'rating_id' AS column_name, count(*) FILTER (WHERE rating_id IS NULL) AS n_null,
       count(*) AS n_rows FROM ratings
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM ratings
UNION ALL SELECT 'movie_id', count(*) FILTER (WHERE movie_id IS NULL), count(*) FROM ratings
UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating IS NULL), count(*) FROM ratings
UNION ALL SELECT 'epoch_s', count(*) FILTER (WHERE epoch_s IS NULL), count(*) FROM ratings
UNION ALL SELECT 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL), count(*) FROM ratings
"""

INTERACTION_SPARSITY = _with(""", cells AS (
  SELECT user_id, movie_id, count(*) AS c FROM clean_log GROUP BY user_id, movie_id)
SELECT c, count(*) AS cells, count(*) / (SELECT count(*) FROM cells) AS share,
       (SELECT count(*) FROM cells) /
       ((SELECT count(DISTINCT user_id) FROM clean_log) *
        (SELECT count(DISTINCT movie_id) FROM clean_log)) AS density
FROM cells GROUP BY c""")

GUEST_ACCOUNT_PROFILE = _with(""", u AS (
  SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_films,
         min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
  FROM clean_log GROUP BY user_id)
SELECT user_id, n, n_films, n - n_films AS n_repeat,
       n / (SELECT count(*) FROM clean_log) AS share, first_epoch_s, last_epoch_s,
       row_number() OVER (ORDER BY n DESC, user_id) AS rank
FROM u""")

LOAD_LATENCY_PROFILE = """
WITH recs AS (
  SELECT DISTINCT rating_id, epoch_s, loaded_at FROM ratings
  WHERE epoch_s >= 788918400 AND epoch_s < 1262304000),
d AS (
  SELECT CAST(floor(epoch(loaded_at)) AS BIGINT) AS load_s, epoch_s FROM recs),
e AS (
  SELECT date '1970-01-01' + CAST(floor(load_s / 86400) AS INTEGER) AS ld,
         load_s - epoch_s AS delay_s FROM d)
SELECT CAST(year(ld) AS INTEGER) AS year, CAST(month(ld) AS INTEGER) AS month, count(*) AS n,
       count(*) FILTER (WHERE delay_s > 86400) AS n_late, max(delay_s) AS max_delay_s,
       quantile_cont(delay_s, 0.5) AS median_delay_s
FROM e GROUP BY year(ld), month(ld)
"""

USER_MEAN_EFFECTS = _with(""", mu AS (SELECT avg(rating) AS mu FROM rated)
SELECT user_id, count(*) AS n, avg(rating - mu) AS b_user,
       sum(rating - mu) / (count(*) + 5) AS b_user_ridge
FROM rated, mu GROUP BY user_id""")

FILM_MEAN_EFFECTS = _with(""", mu AS (SELECT avg(rating) AS mu FROM rated),
bu AS (SELECT user_id, avg(rating - mu) AS b_user FROM rated, mu GROUP BY user_id)
SELECT movie_id, count(*) AS n, avg(rating - mu - b_user) AS b_film,
       sum(rating - mu - b_user) / (count(*) + 5) AS b_film_ridge
FROM rated JOIN bu USING (user_id), mu GROUP BY movie_id""")

RATING_VALUE_SHARES = _with(""", t AS (
  SELECT rating, user_type FROM clean_rows JOIN user_types USING (user_id)),
g AS (SELECT 'all' AS group_name, rating FROM t
      UNION ALL SELECT user_type, rating FROM t)
SELECT group_name, rating, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY group_name) AS share
FROM g GROUP BY group_name, rating""")

GENRE_RATING_QUANTILES = _with(""", x AS (
  SELECT r.rating, unnest(p.parts) AS level
  FROM rated r JOIN film_parsed p USING (movie_id)),
q AS (
  SELECT level, count(*) AS n, min(rating) AS q0, quantile_cont(rating, 0.25) AS q25,
         quantile_cont(rating, 0.5) AS q50, quantile_cont(rating, 0.75) AS q75,
         max(rating) AS q100 FROM x GROUP BY level)
SELECT level, n, q0, q25, q50, q75, q100, q75 - q25 AS iqr,
       CAST(row_number() OVER (ORDER BY q50, level) AS INTEGER) AS rank_by_median
FROM q""")

CLUSTER_COUNT_BOUNDS = _with(""", objs AS (
  SELECT a.movie_id, a.genre_1, a.genre_2 FROM film_attrs a
  WHERE a.movie_id IN (SELECT movie_id FROM rated))
SELECT (SELECT count(*) FROM (SELECT genre_1 AS v FROM objs UNION SELECT genre_2 FROM objs))
         AS k_min,
       (SELECT count(*) FROM (SELECT DISTINCT genre_1, genre_2 FROM objs)) AS k_max,
       (SELECT count(*) FROM objs) AS n_films""")

INGEST_FILM_LINES = """
WITH s AS (
  SELECT line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^\\s+|\\s+$', '', 'g')
           AS s FROM film_lines),
p AS (
  SELECT line_no, s, regexp_matches(s, '(?s)^(.*?)::(.*)::(.*)$') AS has_fields,
         regexp_extract(s, '(?s)^(.*?)::(.*)::(.*)$', 1) AS movie_txt,
         regexp_replace(regexp_extract(s, '(?s)^(.*?)::(.*)::(.*)$', 2), '^\\s+|\\s+$', '', 'g')
           AS title,
         regexp_extract(s, '(?s)^(.*?)::(.*)::(.*)$', 3) AS genres FROM s),
st AS (
  SELECT *, CASE WHEN s = '' THEN 'empty'
                 WHEN NOT has_fields OR genres = '' THEN 'fields'
                 WHEN NOT regexp_matches(movie_txt, '^[+-]?[0-9]+$')
                      OR TRY_CAST(movie_txt AS BIGINT) IS NULL THEN 'movie'
                 WHEN title = '' THEN 'title' ELSE 'ok' END AS status FROM p)
SELECT line_no, status,
       CASE WHEN status = 'ok' THEN CAST(movie_txt AS BIGINT) END AS movie_id,
       CASE WHEN status = 'ok' THEN title END AS title,
       CASE WHEN status = 'ok' THEN genres END AS genres
FROM st
"""

INGEST_RATING_LINES = """
WITH s AS (
  SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM rating_lines),
p AS (
  SELECT line_no, s, string_split(s, '::') AS f FROM s),
v AS (
  SELECT line_no, s, len(f) AS nf,
         CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
         CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS m,
         CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS r,
         CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS BIGINT) END AS e
  FROM p),
st AS (
  SELECT *, CASE WHEN s = '' THEN 'empty' WHEN nf <> 4 THEN 'fields'
                 WHEN u IS NULL THEN 'user' WHEN m IS NULL THEN 'movie'
                 WHEN r IS NULL OR r NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
                   THEN 'rating'
                 WHEN e IS NULL OR e < 788918400 OR e >= 1262304000 THEN 'epoch'
                 ELSE 'ok' END AS status FROM v)
SELECT line_no, status, CASE WHEN status = 'ok' THEN u END AS user_id,
       CASE WHEN status = 'ok' THEN m END AS movie_id,
       CASE WHEN status = 'ok' THEN r END AS rating,
       CASE WHEN status = 'ok' THEN e END AS epoch_s
FROM st
"""

UPSERT_FILM_CATALOG = INGEST_FILM_LINES.replace("\nSELECT line_no, status,", """,
parsed AS (
SELECT line_no, status,""", 1).rstrip() + """),
latest AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn
    FROM parsed WHERE status = 'ok') WHERE rn = 1)
SELECT coalesce(l.movie_id, f.movie_id) AS movie_id,
       CASE WHEN l.movie_id IS NOT NULL THEN l.title ELSE f.title END AS title,
       CASE WHEN l.movie_id IS NOT NULL THEN l.genres ELSE f.genres END AS genres,
       CASE WHEN l.movie_id IS NULL THEN 'kept'
            WHEN f.movie_id IS NULL THEN 'added' ELSE 'changed' END AS source
FROM latest l FULL OUTER JOIN films f ON l.movie_id = f.movie_id
"""

# Query name → statement, for the checks in tests/.
SIMILAR_FILMS = _with(""", dev AS (
  SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM rated),
norms AS (SELECT movie_id, sum(d * d) AS norm FROM dev GROUP BY movie_id HAVING sum(d * d) > 0),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.d * b.d) AS product, count(*) AS n_common
          FROM dev a JOIN dev b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
alike AS (SELECT p.movie_id, similar_id, n_common, round(product / sqrt(x.norm * y.norm), 6) AS similarity
          FROM pairs p JOIN norms x ON x.movie_id = p.movie_id JOIN norms y ON y.movie_id = p.similar_id)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank,
       similar_id, similarity, n_common
FROM alike QUALIFY rank <= 10""")

YEARLY_BACKTEST = _with(""", dated AS (
  SELECT *, CAST(year(make_timestamp(epoch_s * 1000000)) AS INTEGER) AS y FROM clean_log),
years AS (SELECT DISTINCT y AS year FROM dated WHERE y > (SELECT min(y) FROM dated)),
history AS (SELECT year, user_id, movie_id, arg_max(rating, (epoch_s, rating_id)) AS rating
            FROM years JOIN dated ON y < year GROUP BY ALL),
test AS (SELECT y AS year, user_id, movie_id, arg_max(rating, (epoch_s, rating_id)) AS rating
         FROM dated WHERE y IN (SELECT year FROM years) GROUP BY ALL),
mu AS (SELECT year, avg(rating) AS mu, count(*) AS n_history FROM history GROUP BY year),
bu AS (SELECT year, user_id, sum(rating - mu) / (count(*) + 5) AS b_user FROM history JOIN mu USING (year) GROUP BY ALL),
bf AS (SELECT year, movie_id, sum(rating - mu - b_user) / (count(*) + 5) AS b_film
       FROM history JOIN mu USING (year) JOIN bu USING (year, user_id) GROUP BY ALL)
SELECT year, any_value(n_history) AS n_history, count(*) AS n_test,
       sqrt(avg((mu + coalesce(b_user, 0) + coalesce(b_film, 0) - rating) ** 2)) AS rmse,
       sqrt(avg((mu - rating) ** 2)) AS rmse_mean,
       count(*) FILTER (WHERE b_user IS NULL) AS n_new_users, count(*) FILTER (WHERE b_film IS NULL) AS n_new_films
FROM test JOIN mu USING (year) LEFT JOIN bu USING (year, user_id) LEFT JOIN bf USING (year, movie_id) GROUP BY year""")

BY_QUERY = {
    "clean_rating_log": CLEAN_RATING_LOG,
    "current_ratings": CURRENT_RATINGS,
    "rated_rows": RATED_ROWS,
    "title_year_parse": TITLE_YEAR_PARSE,
    "genre_columns": GENRE_COLUMNS,
    "calendar_parts": CALENDAR_PARTS,
    "prior_counts": PRIOR_COUNTS,
    "clean_rows": CLEAN_ROWS,
    "early_reviewer_flag": EARLY_REVIEWER_FLAG,
    "negative_age_audit": NEGATIVE_AGE_AUDIT,
    "early_reviewer_share_by_year": EARLY_REVIEWER_SHARE_BY_YEAR,
    "user_batch_counts": USER_BATCH_COUNTS,
    "film_batch_counts": FILM_BATCH_COUNTS,
    "user_daily_running": USER_DAILY_RUNNING,
    "film_monthly_running": FILM_MONTHLY_RUNNING,
    "genre_level_shares": GENRE_LEVEL_SHARES,
    "title_words": TITLE_WORDS,
    "word_frequency_summary": WORD_FREQUENCY_SUMMARY,
    "column_profile": COLUMN_PROFILE,
    "raw_null_profile": RAW_NULL_PROFILE,
    "interaction_sparsity": INTERACTION_SPARSITY,
    "guest_account_profile": GUEST_ACCOUNT_PROFILE,
    "load_latency_profile": LOAD_LATENCY_PROFILE,
    "user_mean_effects": USER_MEAN_EFFECTS,
    "film_mean_effects": FILM_MEAN_EFFECTS,
    "rating_value_shares": RATING_VALUE_SHARES,
    "genre_rating_quantiles": GENRE_RATING_QUANTILES,
    "cluster_count_bounds": CLUSTER_COUNT_BOUNDS,
}

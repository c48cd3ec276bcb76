"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a complete query over the stored tables registered as views
under their own names (``bars``, ``posts``, ``tickers`` ...). The test suite runs
them in DuckDB and compares with the Spark jobs of the same name.
"""

# NaN test that holds for every NaN bit pattern (DuckDB's isnan misses some).
def _nan(col: str) -> str:
    return f"lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan')"


# Current bars: latest fetched version per (ticker, date), NaN prices as NULL.
CURRENT_BARS_CTE = f"""
cur AS (
  SELECT ticker, date,
         CASE WHEN {_nan('open')} THEN NULL ELSE open END AS open,
         CASE WHEN {_nan('high')} THEN NULL ELSE high END AS high,
         CASE WHEN {_nan('low')} THEN NULL ELSE low END AS low,
         CASE WHEN {_nan('close')} THEN NULL ELSE close END AS close,
         CASE WHEN {_nan('adj_close')} THEN NULL ELSE adj_close END AS adj_close,
         volume
  FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
)"""

# Distinct posts with a UTC day; posts without a timestamp are dropped.
DATED_POSTS_CTE = f"""
dp AS (
  SELECT post_id, ticker, ts, username, content,
         CASE WHEN {_nan('sentiment')} THEN NULL ELSE sentiment END AS sentiment,
         CAST(timezone('UTC', ts) AS DATE) AS day
  FROM (SELECT DISTINCT ON (post_id) * FROM posts)
  WHERE ts IS NOT NULL
),
daily AS (
  SELECT ticker, day, avg(sentiment) AS sentiment, count(content) AS count
  FROM dp GROUP BY ticker, day
)"""

MERGED_CTE = CURRENT_BARS_CTE + "," + DATED_POSTS_CTE + """,
merged AS (
  SELECT c.*, coalesce(d.sentiment, 0.0) AS sentiment
  FROM cur c LEFT JOIN daily d ON c.ticker = d.ticker AND c.date = d.day
)"""

FEATURES_CTE = MERGED_CTE + """,
feat AS (
  SELECT m.*,
    lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2,
    lag(close, 3) OVER w AS close_lag_3, lag(close, 4) OVER w AS close_lag_4,
    lag(close, 5) OVER w AS close_lag_5,
    CASE WHEN count(close) OVER w3 = 3 THEN avg(close) OVER w3 END AS close_roll_mean_3,
    CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS close_roll_mean_7,
    CASE WHEN count(close) OVER w14 = 14 THEN avg(close) OVER w14 END AS close_roll_mean_14,
    CASE WHEN count(close) OVER w3 = 3 THEN stddev_samp(close) OVER w3 END AS close_roll_std_3,
    CASE WHEN count(close) OVER w7 = 7 THEN stddev_samp(close) OVER w7 END AS close_roll_std_7,
    CASE WHEN count(close) OVER w14 = 14 THEN stddev_samp(close) OVER w14 END AS close_roll_std_14
  FROM merged m
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         w3 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
complete AS (
  SELECT * FROM feat
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL AND sentiment IS NOT NULL
    AND close_lag_1 IS NOT NULL AND close_lag_2 IS NOT NULL AND close_lag_3 IS NOT NULL
    AND close_lag_4 IS NOT NULL AND close_lag_5 IS NOT NULL
    AND close_roll_mean_3 IS NOT NULL AND close_roll_mean_7 IS NOT NULL AND close_roll_mean_14 IS NOT NULL
    AND close_roll_std_3 IS NOT NULL AND close_roll_std_7 IS NOT NULL AND close_roll_std_14 IS NOT NULL
)"""

FEATURE_LIST = """sentiment, close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5,
  close_roll_mean_3, close_roll_mean_7, close_roll_mean_14,
  close_roll_std_3, close_roll_std_7, close_roll_std_14"""

LAG_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, date, close, close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5 FROM feat"""

ROLLING_MEAN_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, date, close_roll_mean_3, close_roll_mean_7, close_roll_mean_14 FROM feat"""

ROLLING_STD_SQL = "WITH " + FEATURES_CTE + """
SELECT ticker, date, close_roll_std_3, close_roll_std_7, close_roll_std_14 FROM feat"""

COMPLETE_ROWS_SQL = "WITH " + FEATURES_CTE + f"""
SELECT ticker, date, {FEATURE_LIST}, open, high, low, close, volume FROM complete"""

TRAINING_TABLE_SQL = "WITH " + FEATURES_CTE + f"""
SELECT ticker, date, {FEATURE_LIST}, close AS label FROM complete"""

LATEST_FEATURES_SQL = "WITH " + FEATURES_CTE + f"""
SELECT ticker, date, {FEATURE_LIST}, close AS label FROM complete
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1"""

REGRESSION_METRICS_SQL = "WITH " + FEATURES_CTE + """,
t AS (
  SELECT ticker, close_lag_1 - close AS e,
    CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date)
              <= floor(0.8 * count(*) OVER (PARTITION BY ticker)) THEN 'train' ELSE 'validation' END AS split
  FROM complete
)
SELECT ticker, split, count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae FROM t GROUP BY ticker, split"""

EXPANDING_FOLDS_SQL = "WITH " + FEATURES_CTE + """,
p AS (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS pos,
         count(*) OVER (PARTITION BY ticker) AS n
  FROM complete
),
f AS (
  SELECT p.*, CAST(floor(n / 4) AS BIGINT) AS m, fold FROM p, (SELECT unnest([0, 1, 2]) AS fold)
)
SELECT ticker, date, CAST(fold AS INTEGER) AS fold,
       CASE WHEN pos < n - (3 - fold) * m THEN 'train' ELSE 'test' END AS split
FROM f
WHERE m > 0 AND pos < n - (3 - fold) * m + m"""

ORDER_SERIES_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT ticker, date, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS INTEGER) AS row_idx FROM cur"""

LAST_DATE_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT ticker, max(date) AS last_date FROM cur GROUP BY ticker"""

FILL_GAPS_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT ticker, date,
  coalesce(last_value(open IGNORE NULLS) OVER wb, first_value(open IGNORE NULLS) OVER wa) AS open,
  coalesce(last_value(high IGNORE NULLS) OVER wb, first_value(high IGNORE NULLS) OVER wa) AS high,
  coalesce(last_value(low IGNORE NULLS) OVER wb, first_value(low IGNORE NULLS) OVER wa) AS low,
  coalesce(last_value(close IGNORE NULLS) OVER wb, first_value(close IGNORE NULLS) OVER wa) AS close,
  coalesce(last_value(adj_close IGNORE NULLS) OVER wb, first_value(adj_close IGNORE NULLS) OVER wa) AS adj_close,
  coalesce(last_value(volume IGNORE NULLS) OVER wb, first_value(volume IGNORE NULLS) OVER wa) AS volume
FROM cur
WINDOW wb AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wa AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

PCT_CHANGE_CTE = CURRENT_BARS_CTE + """,
x AS (
  SELECT ticker, date, last_value(close IGNORE NULLS) OVER (
    PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x
  FROM cur
),
pc AS (
  SELECT ticker, date, x, lag(x) OVER (PARTITION BY ticker ORDER BY date) AS xp FROM x
),
ret AS (
  SELECT ticker, date,
    CASE WHEN x IS NULL OR xp IS NULL OR xp = 0 THEN 0.0 ELSE x / xp - 1 END AS pct_change
  FROM pc
)"""

PCT_CHANGE_SQL = "WITH " + PCT_CHANGE_CTE + "\nSELECT ticker, date, pct_change FROM ret"

RETURN_VOLATILITY_SQL = "WITH " + PCT_CHANGE_CTE + """
SELECT ticker, date,
  CASE WHEN count(pct_change) OVER w = 14 THEN stddev_samp(pct_change) OVER w END AS volatility
FROM ret
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

SMA_BACKFILLED_SQL = "WITH " + CURRENT_BARS_CTE + """,
m AS (
  SELECT ticker, date,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS m
  FROM cur
  WINDOW w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, first_value(m IGNORE NULLS) OVER (
  PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS sma_5
FROM m"""

GUARDED_CHANGE_SQL = "WITH " + CURRENT_BARS_CTE + """,
g AS (
  SELECT ticker, date, close, lag(close) OVER w AS prev, row_number() OVER w AS rn
  FROM cur WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date, (close - prev) / (abs(prev) + 1e-9) AS change FROM g WHERE rn > 1"""

RSI_SQL = "WITH " + CURRENT_BARS_CTE + """,
d AS (SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS d FROM cur),
a AS (
  SELECT ticker, date,
    CASE WHEN count(d) OVER w = 14 THEN avg(greatest(d, 0.0)) OVER w END AS g,
    CASE WHEN count(d) OVER w = 14 THEN avg(greatest(-d, 0.0)) OVER w END AS l
  FROM d WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date,
  CASE WHEN g IS NULL OR l IS NULL THEN NULL
       WHEN l = 0 AND g > 0 THEN 100.0
       WHEN l = 0 AND g = 0 THEN 50.0
       ELSE 100.0 - 100.0 / (1.0 + g / l) END AS rsi
FROM a"""

MERGE_BAR_VERSIONS_SQL = """
SELECT ticker, date, open, high, low, close, adj_close, volume, fetched_at FROM bars
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1"""

VALIDATE_BARS_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT ticker, date, 'null_close' AS rule FROM cur WHERE close IS NULL
UNION ALL SELECT ticker, date, 'nonpositive_close' FROM cur WHERE close <= 0
UNION ALL SELECT ticker, date, 'high_below_low' FROM cur WHERE high < low
UNION ALL SELECT ticker, date, 'negative_volume' FROM cur WHERE volume < 0
UNION ALL SELECT ticker, date, 'weekend_date' FROM cur WHERE dayofweek(date) IN (0, 6)"""

NEUTRAL_SENTIMENT_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT ticker, date, close, 0.0 AS sentiment FROM cur"""

DAILY_SENTIMENT_SQL = "WITH " + DATED_POSTS_CTE + "\nSELECT ticker, day, sentiment, count FROM daily"

RESAMPLE_DAILY_SQL = "WITH " + DATED_POSTS_CTE + """,
span AS (SELECT ticker, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY ticker),
cal AS (
  SELECT ticker, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT c.ticker, c.day, d.sentiment FROM cal c LEFT JOIN daily d ON c.ticker = d.ticker AND c.day = d.day"""

RECENT_POSTS_SQL = "WITH " + DATED_POSTS_CTE + """
SELECT post_id, ticker, ts, username, content, sentiment FROM dp
WHERE day >= DATE '2024-12-31' - INTERVAL 30 DAY AND day < DATE '2024-12-31'"""

MERGE_SENTIMENT_SQL = "WITH " + MERGED_CTE + """
SELECT ticker, date, open, high, low, close, adj_close, volume, sentiment FROM merged"""

LAGGED_SENTIMENT_SQL = "WITH " + MERGED_CTE + """
SELECT ticker, date, sentiment,
  lag(sentiment, 1) OVER w AS sentiment_lag_1, lag(sentiment, 3) OVER w AS sentiment_lag_3
FROM merged WINDOW w AS (PARTITION BY ticker ORDER BY date)"""

JOIN_POSTS_SQL = "WITH " + CURRENT_BARS_CTE + f""",
p AS (
  SELECT post_id, ticker, ts, CASE WHEN {_nan('sentiment')} THEN NULL ELSE sentiment END AS sentiment
  FROM (SELECT DISTINCT ON (post_id) * FROM posts)
)
SELECT c.ticker, c.date, c.close, p.post_id, coalesce(p.sentiment, 0.0) AS sentiment
FROM cur c LEFT JOIN p ON c.ticker = p.ticker AND timezone('UTC', p.ts) = CAST(c.date AS TIMESTAMP)"""

SEQUENCE_FEATURES_CTE = MERGED_CTE + """,
x AS (
  SELECT ticker, date, close, sentiment,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS x,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS m
  FROM merged
  WINDOW w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
y AS (
  SELECT *, lag(x) OVER (PARTITION BY ticker ORDER BY date) AS xp,
    first_value(m IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS sma
  FROM x
),
sf AS (
  SELECT ticker, date, coalesce(close, 0.0) AS close,
    coalesce(CASE WHEN x IS NULL OR xp IS NULL OR xp = 0 THEN 0.0 ELSE x / xp - 1 END, 0.0) AS pct_change,
    coalesce(sma, 0.0) AS sma_5, coalesce(sentiment, 0.0) AS sentiment
  FROM y
),
st AS (
  SELECT ticker,
    avg(close) AS close_mean, CASE WHEN stddev_pop(close) = 0 THEN 1.0 ELSE stddev_pop(close) END AS close_scale,
    avg(pct_change) AS pct_mean, CASE WHEN stddev_pop(pct_change) = 0 THEN 1.0 ELSE stddev_pop(pct_change) END AS pct_scale,
    avg(sma_5) AS sma_mean, CASE WHEN stddev_pop(sma_5) = 0 THEN 1.0 ELSE stddev_pop(sma_5) END AS sma_scale,
    avg(sentiment) AS sent_mean, CASE WHEN stddev_pop(sentiment) = 0 THEN 1.0 ELSE stddev_pop(sentiment) END AS sent_scale
  FROM sf GROUP BY ticker
)"""

SEQUENCE_FEATURES_SQL = "WITH " + SEQUENCE_FEATURES_CTE + "\nSELECT * FROM sf"

FIT_SCALER_SQL = "WITH " + SEQUENCE_FEATURES_CTE + """
SELECT ticker, 'close' AS feature, close_mean AS mean, close_scale AS scale FROM st
UNION ALL SELECT ticker, 'pct_change', pct_mean, pct_scale FROM st
UNION ALL SELECT ticker, 'sma_5', sma_mean, sma_scale FROM st
UNION ALL SELECT ticker, 'sentiment', sent_mean, sent_scale FROM st"""

APPLY_SCALER_SQL = "WITH " + SEQUENCE_FEATURES_CTE + """
SELECT sf.ticker, sf.date,
  (sf.close - st.close_mean) / st.close_scale AS close,
  (sf.pct_change - st.pct_mean) / st.pct_scale AS pct_change,
  (sf.sma_5 - st.sma_mean) / st.sma_scale AS sma_5,
  (sf.sentiment - st.sent_mean) / st.sent_scale AS sentiment
FROM sf JOIN st USING (ticker)"""

CHRONOLOGICAL_SPLIT_SQL = "WITH " + SEQUENCE_FEATURES_CTE + """,
s AS (
  SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM sf
),
samples AS (SELECT ticker, date FROM s WHERE rn > 20)
SELECT ticker, date,
  CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date)
            <= floor(0.8 * count(*) OVER (PARTITION BY ticker)) THEN 'train' ELSE 'validation' END AS split
FROM samples"""

FORECAST_CALENDAR_SQL = "WITH " + CURRENT_BARS_CTE + """,
o AS (SELECT ticker, max(date) AS origin FROM cur GROUP BY ticker),
s AS (SELECT ticker, origin, unnest(range(1, 31)) AS step FROM o)
SELECT ticker, CAST(step AS INTEGER) AS step, CAST(origin + step * INTERVAL 1 DAY AS DATE) AS date,
       strftime(CAST(origin + step * INTERVAL 1 DAY AS DATE), '%Y-%m-%d') AS date_text
FROM s"""

CLEAN_POSTS_SQL = """
SELECT post_id,
  trim(regexp_replace(regexp_replace(regexp_replace(content, 'https?://\\S*', '', 'g'),
       '@[[:alnum:]_]+', '', 'g'), '\\s+', ' ', 'g')) AS content
FROM (SELECT DISTINCT ON (post_id) * FROM posts)"""

RECURSIVE_LINEAR_FORECAST_SQL = "WITH RECURSIVE " + FEATURES_CTE + """,
tailc AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rd FROM merged
),
hist AS (
  SELECT ticker, max(date) AS origin,
         list(close ORDER BY date) FILTER (WHERE rd <= 14) AS closes
  FROM tailc GROUP BY ticker
),
f0 AS (
  SELECT ticker, [sentiment, close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5,
                  close_roll_mean_3, close_roll_mean_7, close_roll_mean_14,
                  close_roll_std_3, close_roll_std_7, close_roll_std_14] AS f
  FROM complete QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
),
init AS (
  SELECT h.ticker, h.origin,
         list_concat(list_resize(CAST([] AS DOUBLE[]), 14 - len(h.closes)), h.closes) AS c, f0.f
  FROM hist h JOIN f0 USING (ticker)
),
rec(ticker, origin, step, c, f, p) AS (
  SELECT ticker, origin, 0, c, f, CAST(NULL AS DOUBLE) FROM init
  UNION ALL
  SELECT ticker, origin, step + 1, c2,
    CASE WHEN list_count(c2) = 14 THEN
      [0.0, c2[13], c2[12], c2[11], c2[10], c2[9],
       list_avg(c2[12:14]), list_avg(c2[8:14]), list_avg(c2[1:14]),
       list_stddev_samp(c2[12:14]), list_stddev_samp(c2[8:14]), list_stddev_samp(c2[1:14])]
    ELSE f END,
    p2
  FROM (
    SELECT ticker, origin, step, f,
      0.5 * f[7] + 0.3 * f[2] + 0.2 * f[9] + 0.05 * f[11] + f[1] AS p2,
      list_concat(c[2:14], [0.5 * f[7] + 0.3 * f[2] + 0.2 * f[9] + 0.05 * f[11] + f[1]]) AS c2
    FROM rec WHERE step < 30
  )
)
SELECT ticker, CAST(step AS INTEGER) AS step, CAST(origin + step * INTERVAL 1 DAY AS DATE) AS date, p AS predicted_close
FROM rec WHERE step > 0"""

# Whole-word, case-insensitive match of a term made of word characters.
_WORD_MATCH = "regexp_matches(p.content, '(?i)(^|[^\\p{L}\\p{Nd}_])' || t.term || '([^\\p{L}\\p{Nd}_]|$)')"

SEARCH_POSTS_SQL = "WITH " + DATED_POSTS_CTE + f""",
t AS (SELECT min(ticker) AS term FROM tickers)
SELECT p.post_id, p.ticker, p.ts, p.username, p.content
FROM dp p, t WHERE {_WORD_MATCH}"""

CAP_POSTS_SQL = "WITH " + DATED_POSTS_CTE + f""",
t AS (SELECT DISTINCT ticker AS term FROM tickers),
m AS (SELECT t.term, p.post_id, p.ts FROM t JOIN dp p ON {_WORD_MATCH})
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY ts DESC, post_id) AS INTEGER) AS rank, post_id, ts
FROM m QUALIFY rank <= 100"""

def _price_field(name: str) -> str:
    """The field under a cleaned header name, NULL if absent or a null token."""
    raw = f"CASE WHEN list_contains(header, '{name}') THEN fields[list_position(header, '{name}')] END"
    return f"CASE WHEN lower({raw}) IN ('', 'nan', 'null') THEN NULL ELSE {raw} END"


INGEST_PRICE_FILES_SQL = rf"""
WITH f AS (SELECT file_name, body FROM csv_files WHERE kind = 'prices'),
lines AS (
  SELECT file_name, unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no,
         unnest(string_split(body, chr(10))) AS raw0
  FROM f
),
l AS (SELECT file_name, line_no, regexp_replace(raw0, '\r$', '') AS raw FROM lines),
h AS (
  SELECT file_name, list_transform(string_split(raw, ','),
         lambda x: lower(trim(regexp_replace(x, '^' || chr(65279), '')))) AS header
  FROM l WHERE line_no = 1
),
d AS (
  SELECT l.file_name, l.line_no, h.header, string_split(l.raw, ',') AS fields
  FROM l JOIN h USING (file_name) WHERE l.line_no > 1 AND l.raw <> ''
),
t AS (
  SELECT file_name, line_no, header, fields,
    {_price_field('date')} AS date_t, {_price_field('open')} AS open_t, {_price_field('high')} AS high_t,
    {_price_field('low')} AS low_t, {_price_field('close')} AS close_t,
    {_price_field('adj close')} AS adj_t, {_price_field('volume')} AS vol_t
  FROM d
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(date_t), '\d{{4}}-\d{{2}}-\d{{2}}')
         THEN CAST(try_strptime(trim(date_t), '%Y-%m-%d') AS DATE) END AS date,
    TRY_CAST(trim(open_t) AS DOUBLE) AS open, TRY_CAST(trim(high_t) AS DOUBLE) AS high,
    TRY_CAST(trim(low_t) AS DOUBLE) AS low, TRY_CAST(trim(close_t) AS DOUBLE) AS close,
    TRY_CAST(trim(adj_t) AS DOUBLE) AS adj_close,
    CASE WHEN regexp_full_match(trim(vol_t), '[+-]?\d+') THEN TRY_CAST(trim(vol_t) AS BIGINT) END AS volume
  FROM t
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
  CASE WHEN file_name <> 'data/shared_history.csv'
       THEN nullif(regexp_extract(file_name, '^data/(.+?)_history\.csv$', 1), '') END AS ticker,
  date, open, high, low, close, adj_close, volume
FROM typed
WHERE list_contains(header, 'date') AND list_contains(header, 'close')
  AND len(fields) = len(header) AND date IS NOT NULL
  AND NOT (open_t IS NOT NULL AND open IS NULL) AND NOT (high_t IS NOT NULL AND high IS NULL)
  AND NOT (low_t IS NOT NULL AND low IS NULL) AND NOT (close_t IS NOT NULL AND close IS NULL)
  AND NOT (adj_t IS NOT NULL AND adj_close IS NULL) AND NOT (vol_t IS NOT NULL AND volume IS NULL)
"""

UPSERT_PRICE_FILES_SQL = f"""
WITH ing AS ({INGEST_PRICE_FILES_SQL}),
v AS (
  SELECT ticker, date, open, high, low, close, adj_close, volume, 'bars' AS source, fetched_at AS version_at,
         0 AS prio, CAST(NULL AS VARCHAR) AS fname, CAST(NULL AS INTEGER) AS line
  FROM bars
  UNION ALL
  SELECT i.ticker, i.date, i.open, i.high, i.low, i.close, i.adj_close, i.volume, 'file', c.written_at,
         1, i.file_name, i.line_no
  FROM ing i JOIN csv_files c USING (file_name) WHERE i.ticker IS NOT NULL
)
SELECT ticker, date, open, high, low, close, adj_close, volume, source, version_at FROM v
QUALIFY row_number() OVER (PARTITION BY ticker, date
                           ORDER BY version_at DESC, prio DESC, fname DESC NULLS LAST, line DESC NULLS LAST) = 1
"""

SCRAPED_OBJECTS_CTE = """
obj AS (
  SELECT scraped_at, ticker, line,
         json_extract_string(line, '$.id') AS id_t,
         json_extract_string(line, '$.date') AS date_t,
         json_extract_string(line, '$.content') AS content,
         CASE WHEN json_type(line, '$.user') = 'OBJECT' THEN json_extract_string(line, '$.user.username') END AS username
  FROM post_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)"""

PARSE_SCRAPED_LINES_SQL = "WITH " + SCRAPED_OBJECTS_CTE + """
SELECT scraped_at, ticker,
       CASE WHEN regexp_full_match(id_t, '-?\\d+') THEN TRY_CAST(id_t AS BIGINT) END AS post_id,
       TRY_CAST(date_t AS TIMESTAMPTZ) AS ts, username, content
FROM obj"""

PARSE_POST_DATES_SQL = "WITH " + SCRAPED_OBJECTS_CTE + """
SELECT scraped_at, ticker, date_t AS date_text, TRY_CAST(date_t AS TIMESTAMPTZ) AS ts,
       CAST(timezone('UTC', TRY_CAST(date_t AS TIMESTAMPTZ)) AS DATE) AS day
FROM obj WHERE date_t IS NOT NULL"""

RESOLVE_POST_SOURCE_SQL = """
WITH usable AS (
  SELECT file_name FROM csv_files
  WHERE list_contains(list_transform(
          string_split(regexp_replace(split_part(body, chr(10), 1), '\\r$', ''), ','),
          lambda h: lower(trim(regexp_replace(h, '^' || chr(65279), '')))), 'date')
),
shared AS (SELECT file_name FROM usable WHERE file_name = 'data/shared_tweets_processed.csv')
SELECT t.ticker,
  CASE WHEN o.file_name IS NOT NULL THEN o.file_name ELSE s.file_name END AS file_name,
  CASE WHEN o.file_name IS NOT NULL THEN 'ticker' WHEN s.file_name IS NOT NULL THEN 'shared' END AS source
FROM tickers t
LEFT JOIN usable o ON o.file_name = 'data/' || t.ticker || '_tweets_processed.csv'
LEFT JOIN shared s ON true"""

FETCH_HISTORY_JOB_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT ticker, date, open, high, low, close, adj_close, volume FROM cur
WHERE date >= DATE '2024-12-31' - INTERVAL 120 MONTH AND date < DATE '2024-12-31'"""

BARS_CSV_ROUNDTRIP_SQL = "WITH " + CURRENT_BARS_CTE + """
SELECT ticker, date, open, high, low, close, adj_close, volume FROM cur"""

FORECAST_VS_ACTUAL_SQL = "WITH " + CURRENT_BARS_CTE + f""",
lines AS (
  SELECT DISTINCT file_name, written_at, date, CASE WHEN {_nan('predicted_close')} THEN NULL ELSE predicted_close END AS p
  FROM forecasts WHERE date IS NOT NULL
),
steps AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY file_name, written_at ORDER BY date) AS INT) AS step,
         regexp_extract(file_name, 'predictions_(.*)\\.csv', 1) AS ticker
  FROM lines
)
SELECT s.ticker, s.step, count(*) AS n, avg((p - close) ** 2) AS mse, avg(abs(p - close)) AS mae
FROM steps s JOIN cur USING (ticker, date) WHERE p IS NOT NULL AND close IS NOT NULL
GROUP BY ALL"""

SENTIMENT_RETURN_LAGS_SQL = "WITH " + PCT_CHANGE_CTE + "," + DATED_POSTS_CTE + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i FROM ret),
scored AS (SELECT n.ticker, n.i, d.sentiment FROM numbered n JOIN daily d ON n.ticker = d.ticker AND n.date = d.day WHERE d.sentiment IS NOT NULL),
pairs AS (
  SELECT s.ticker, CAST(l.lag AS INT) AS lag, s.sentiment AS s, n.pct_change AS r
  FROM scored s, range(6) l(lag) JOIN numbered n ON n.ticker = s.ticker AND n.i = s.i + l.lag
)
SELECT ticker, lag, count(*) AS n,
       CASE WHEN min(s) < max(s) AND min(r) < max(r) THEN greatest(-1, least(1, corr(s, r))) END AS correlation
FROM pairs GROUP BY ticker, lag HAVING count(*) >= 2"""

REFETCH_PLAN_JOB_SQL = "WITH " + CURRENT_BARS_CTE + """,
usable AS (
  SELECT c.ticker, date, exchange FROM cur c LEFT JOIN tickers t ON t.ticker = c.ticker
  WHERE close IS NOT NULL AND date >= DATE '2024-12-31' - INTERVAL 120 MONTH AND date < DATE '2024-12-31'
),
days AS (
  SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS day
  FROM (SELECT DISTINCT exchange, date FROM usable WHERE exchange IS NOT NULL AND isodow(date) < 6)
),
missing AS (
  SELECT t.ticker, d.date, d.day - row_number() OVER (PARTITION BY t.ticker ORDER BY d.date) AS run
  FROM tickers t JOIN days d ON d.exchange = t.exchange
  WHERE d.date >= listed_on AND (delisted_on IS NULL OR d.date < delisted_on)
    AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.ticker = t.ticker AND u.date = d.date)
)
SELECT ticker, min(date) AS start_date, CAST(max(date) + INTERVAL 1 DAY AS DATE) AS end_date, count(*) AS n_days
FROM missing GROUP BY ticker, run"""

RANK_FORECASTS_JOB_SQL = "WITH " + CURRENT_BARS_CTE + f""",
lines AS (
  SELECT DISTINCT file_name, written_at, date, CASE WHEN {_nan('predicted_close')} THEN NULL ELSE predicted_close END AS p
  FROM forecasts
),
newest AS (
  SELECT t.ticker, l.* FROM lines l JOIN tickers t ON l.file_name = 'predictions_' || t.ticker || '.csv' AND t.delisted_on IS NULL
  QUALIFY written_at = max(written_at) OVER (PARTITION BY t.ticker)
),
runs AS (
  SELECT ticker, min(date) AS first_date, max(date) FILTER (p IS NOT NULL) AS target_date,
         arg_max(p, date) FILTER (p IS NOT NULL) AS target_close
  FROM newest GROUP BY ticker
),
bases AS (
  SELECT r.ticker, arg_max(c.close, c.date) AS last_close FROM runs r JOIN cur c ON c.ticker = r.ticker AND c.date < r.first_date
  WHERE c.close > 0 GROUP BY r.ticker
),
errors AS (
  SELECT c.ticker, avg(abs(p - close)) AS error
  FROM lines l JOIN cur c ON l.file_name = 'predictions_' || c.ticker || '.csv' AND l.date = c.date
  WHERE p IS NOT NULL AND close IS NOT NULL GROUP BY c.ticker
)
SELECT CAST(row_number() OVER (ORDER BY target_close / last_close - 1 DESC, ticker) AS INT) AS rank, ticker, last_close,
       target_date, target_close, target_close / last_close - 1 AS expected_change, error / last_close AS past_error
FROM runs JOIN bases USING (ticker) LEFT JOIN errors USING (ticker) WHERE target_close IS NOT NULL"""

# Tokens with their lexicon kinds and valences, one row per distinct post.
SCORING_CTE = r"""
lex AS (SELECT map(list(token), list(valence)) AS v, map(list(token), list(kind)) AS k FROM lexicon),
p AS (SELECT DISTINCT ON (post_id) post_id, content FROM posts),
t AS (
  SELECT post_id, content,
    list_filter(list_transform(regexp_split_to_array(coalesce(content, ''), '[\s\x{0B}\x{85}\pZ]+'),
        lambda x: regexp_replace(x, '^[.,!?;:"''()]+|[.,!?;:"''()]+$', '', 'g')), lambda x: x <> '') AS toks
  FROM p
),
e AS (
  SELECT t.post_id, t.content, t.toks,
    list_transform(t.toks, lambda x: coalesce(map_extract_value(lex.k, lower(x)), '')) AS kinds,
    list_transform(t.toks, lambda x: map_extract_value(lex.v, lower(x))) AS vals
  FROM t, lex
)"""

_NEGATED = ("((i > 1 AND kinds[i - 1] = 'negation') OR (i > 2 AND kinds[i - 2] = 'negation')"
            " OR (i > 3 AND kinds[i - 3] = 'negation'))")

COMPOUND_SENTIMENT_SQL = "WITH " + SCORING_CTE + rf""",
c AS (
  SELECT post_id, content, toks, kinds, vals,
    coalesce(regexp_matches(coalesce(content, ''), '\p{{Ll}}'), false) AS has_lower,
    coalesce(list_position(kinds, 'contrast'), 0) AS but_at
  FROM e
),
v1 AS (
  SELECT *, list_transform(toks, lambda x, i: CASE WHEN kinds[i] = 'word' THEN
      vals[i] + CASE WHEN i > 1 AND kinds[i - 1] = 'booster' THEN vals[i - 1] * sign(vals[i]) ELSE 0.0 END END) AS a
  FROM c
),
v2 AS (
  SELECT *, list_transform(toks, lambda x, i: CASE WHEN kinds[i] = 'word' THEN
      a[i] + CASE WHEN x = upper(x) AND x <> lower(x) AND has_lower THEN 0.733 * sign(a[i]) ELSE 0.0 END END) AS b
  FROM v1
),
v3 AS (
  SELECT *, list_transform(toks, lambda x, i: CASE WHEN kinds[i] = 'word' THEN
      CASE WHEN {_NEGATED} THEN b[i] * -0.74 ELSE b[i] END END) AS n
  FROM v2
),
v4 AS (
  SELECT *, list_transform(toks, lambda x, i: CASE WHEN kinds[i] = 'word' THEN
      CASE WHEN but_at = 0 THEN n[i] WHEN i < but_at THEN n[i] * 0.5 WHEN i > but_at THEN n[i] * 1.5 ELSE n[i] END END) AS w
  FROM v3
),
s AS (
  SELECT post_id, content,
    list_reduce(list_prepend(0.0, list_transform(w, lambda x: coalesce(x, 0.0))), lambda acc, x: acc + x) AS s,
    least(length(coalesce(content, '')) - length(replace(coalesce(content, ''), '!', '')), 4) AS bangs
  FROM v4
),
s2 AS (SELECT post_id, CASE WHEN s <> 0 THEN s + bangs * 0.292 * sign(s) ELSE s END AS s2 FROM s)
SELECT post_id, coalesce(s2 / sqrt(s2 * s2 + 15.0), 0.0) AS sentiment FROM s2"""

POLARITY_SENTIMENT_SQL = "WITH " + SCORING_CTE + f""",
v AS (
  SELECT post_id, list_filter(list_transform(kinds, lambda x, i: CASE WHEN kinds[i] = 'word' THEN
      CASE WHEN {_NEGATED}
           THEN vals[i] * CASE WHEN i > 1 AND kinds[i - 1] = 'booster' THEN 1.0 + vals[i - 1] ELSE 1.0 END * -0.74
           ELSE vals[i] * CASE WHEN i > 1 AND kinds[i - 1] = 'booster' THEN 1.0 + vals[i - 1] ELSE 1.0 END END END),
    lambda x: x IS NOT NULL) AS words
  FROM e
),
m AS (
  SELECT post_id, CASE WHEN len(words) > 0
    THEN list_reduce(list_prepend(0.0, words), lambda acc, x: acc + x) / len(words) / 4.0 ELSE 0.0 END AS mean
  FROM v
)
SELECT post_id, coalesce(greatest(-1.0, least(1.0, mean)), 0.0) AS sentiment FROM m"""

SCORE_POSTS_SQL = f"""
WITH scored AS ({COMPOUND_SENTIMENT_SQL})
SELECT p.post_id, p.ticker, p.ts, p.username, p.content, s.sentiment
FROM posts p JOIN scored s USING (post_id)"""

ORACLE_SQL = {
    "lag_features": LAG_FEATURES_SQL,
    "rolling_mean": ROLLING_MEAN_SQL,
    "rolling_std": ROLLING_STD_SQL,
    "complete_rows": COMPLETE_ROWS_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "latest_features": LATEST_FEATURES_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "expanding_folds": EXPANDING_FOLDS_SQL,
    "order_series": ORDER_SERIES_SQL,
    "last_date": LAST_DATE_SQL,
    "fill_gaps": FILL_GAPS_SQL,
    "pct_change": PCT_CHANGE_SQL,
    "return_volatility": RETURN_VOLATILITY_SQL,
    "sma_backfilled": SMA_BACKFILLED_SQL,
    "guarded_change": GUARDED_CHANGE_SQL,
    "rsi": RSI_SQL,
    "merge_bar_versions": MERGE_BAR_VERSIONS_SQL,
    "validate_bars": VALIDATE_BARS_SQL,
    "neutral_sentiment": NEUTRAL_SENTIMENT_SQL,
    "daily_sentiment": DAILY_SENTIMENT_SQL,
    "resample_daily": RESAMPLE_DAILY_SQL,
    "recent_posts": RECENT_POSTS_SQL,
    "merge_sentiment": MERGE_SENTIMENT_SQL,
    "lagged_sentiment": LAGGED_SENTIMENT_SQL,
    "join_posts": JOIN_POSTS_SQL,
    "sequence_features": SEQUENCE_FEATURES_SQL,
    "fit_scaler": FIT_SCALER_SQL,
    "apply_scaler": APPLY_SCALER_SQL,
    "chronological_split": CHRONOLOGICAL_SPLIT_SQL,
    "forecast_calendar": FORECAST_CALENDAR_SQL,
    "clean_posts": CLEAN_POSTS_SQL,
    "recursive_linear_forecast": RECURSIVE_LINEAR_FORECAST_SQL,
    "search_posts": SEARCH_POSTS_SQL,
    "cap_posts": CAP_POSTS_SQL,
    "ingest_price_files": INGEST_PRICE_FILES_SQL,
    "upsert_price_files": UPSERT_PRICE_FILES_SQL,
    "parse_scraped_lines": PARSE_SCRAPED_LINES_SQL,
    "forecast_vs_actual": FORECAST_VS_ACTUAL_SQL,
    "parse_post_dates": PARSE_POST_DATES_SQL,
    "resolve_post_source": RESOLVE_POST_SOURCE_SQL,
    "fetch_history_job": FETCH_HISTORY_JOB_SQL,
    "bars_csv_roundtrip": BARS_CSV_ROUNDTRIP_SQL,
    "compound_sentiment": COMPOUND_SENTIMENT_SQL,
    "polarity_sentiment": POLARITY_SENTIMENT_SQL,
    "score_posts": SCORE_POSTS_SQL,
    "sentiment_return_lags": SENTIMENT_RETURN_LAGS_SQL,
    "refetch_plan_job": REFETCH_PLAN_JOB_SQL,
    "rank_forecasts_job": RANK_FORECASTS_JOB_SQL,
}

"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each statement runs over the input tables registered as views under their own
names and returns what the job of the same name returns. They are independent
restatements of the rules, used to test the Spark jobs; they are not how the
jobs run. DuckDB spells integer division ``//``, needs ``'g'`` for global regex
replacement, and reserves ``by``.
"""

from __future__ import annotations


def _clean(x: str) -> str:
    out = f"regexp_replace({x}, '<[^>]+>', ' ', 'g')"
    out = f"regexp_replace({out}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')"
    for entity, char in (("&#x27;", "''"), ("&#x2F;", "/"), ("&quot;", '"'), ("&amp;", "&"),
                         ("&lt;", "<"), ("&gt;", ">")):
        out = f"replace({out}, '{entity}', '{char}')"
    return f"coalesce(trim({out}, ' '), '')"


# Copies tied on offset and load number are settled by content, as in the jobs.
STORY_TIES = ('"by" ASC NULLS LAST, title ASC NULLS LAST, url ASC NULLS LAST, text ASC NULLS LAST, '
              '"time" ASC NULLS LAST, score ASC NULLS LAST, descendants ASC NULLS LAST, '
              'coalesce(len(kids), -1) DESC')
COMMENT_TIES = ('"by" ASC NULLS LAST, text_clean ASC NULLS LAST, text ASC NULLS LAST, '
                '"time" ASC NULLS LAST, parent ASC NULLS LAST, coalesce(len(kids), -1) DESC')
ITEM_TIES = ('"by" ASC NULLS LAST, "time" ASC NULLS LAST, parent ASC NULLS LAST, '
             'coalesce(len(kids), -1) DESC')

TOKEN = r"'[\p{L}\p{N}]+(?:[''-][\p{L}\p{N}]+)*'"
DOMAIN = r"'https?://(?:www\.)?([^/]+)'"

SILVER_STORIES_CTE = f"""
silver_stories_all AS (
  SELECT id, "by" AS author, title, url, regexp_extract(url, {DOMAIN}, 1) AS domain, score,
         descendants, {_clean('text')} AS text_clean, "timestamp", _ingested_at,
         text AS text_raw, type, kids
  FROM bronze_stories WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _kafka_offset DESC, _batch_id DESC,
                             {STORY_TIES}) = 1
),
silver_stories AS (
  SELECT id, author, title, url, domain, score, descendants, text_clean, "timestamp", _ingested_at
  FROM silver_stories_all
)"""

SILVER_COMMENTS_CTE = f"""
silver_comments_all AS (
  SELECT id, author, parent, text_clean, "timestamp", _ingested_at, text AS text_raw, kids,
         deleted, dead FROM (
    SELECT *, "by" AS author, {_clean('text')} AS text_clean
    FROM bronze_comments
    WHERE id IS NOT NULL AND NOT coalesce(deleted, false) AND NOT coalesce(dead, false))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _kafka_offset DESC, _batch_id DESC,
                             {COMMENT_TIES}) = 1
  AND length(text_clean) > 0
),
silver_comments AS (
  SELECT id, author, parent, text_clean, "timestamp", _ingested_at FROM silver_comments_all
)"""

SCORED_CTE = f"""
comment_scores AS (
  SELECT t.id, sum(w.polarity) AS score
  FROM (SELECT id, unnest(regexp_extract_all(text_clean, {TOKEN})) AS tok FROM silver_comments) t
  JOIN sentiment_words w ON lower(t.tok) = lower(w.word)
  GROUP BY t.id
),
scored AS (
  SELECT c.id, c.author, c.parent, c.text_clean, c."timestamp",
         CASE WHEN coalesce(s.score, 0) > 0 THEN 'pos' WHEN coalesce(s.score, 0) < 0 THEN 'neg'
              ELSE 'neutral' END AS sentiment_result
  FROM silver_comments c LEFT JOIN comment_scores s ON c.id = s.id
)"""

QUALITY_CTE = """
features AS (
  SELECT id, author, parent, text_raw, text_clean,
         CAST(len(string_split(text_clean, ' ')) AS INTEGER) AS word_count,
         CAST(length(text_clean) AS INTEGER) AS char_count,
         text_clean <> '' AS has_text,
         coalesce(len(kids) > 0, false) AS has_replies,
         coalesce(deleted, false) AS is_deleted, coalesce(dead, false) AS is_dead,
         CAST(len(list_distinct(string_split(text_clean, ' '))) AS INTEGER) AS distinct_words
  FROM silver_comments_all
),
quality AS (
  SELECT *, CAST(CASE WHEN word_count = 0 THEN 0 ELSE
           6 * least(word_count, 100) + 3 * ((100 * distinct_words) // word_count)
           + CASE WHEN has_replies THEN 100 ELSE 0 END END AS INTEGER) AS points
  FROM features
),
quality_scored AS (SELECT *, CAST(points AS DOUBLE) / 1000 AS quality_score FROM quality)"""

ITEMS_CTE = f"""
items AS (
  SELECT id, source, parent, type, "by", "time", kids FROM (
    SELECT id, 'story' AS source, CAST(NULL AS BIGINT) AS parent, type, "by", "time", kids,
           _kafka_offset, _batch_id FROM bronze_stories WHERE id IS NOT NULL
    UNION ALL
    SELECT id, 'comment', parent, type, "by", "time", kids, _kafka_offset, _batch_id
    FROM bronze_comments WHERE id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _kafka_offset DESC, _batch_id DESC,
                             {ITEM_TIES}) = 1
)"""

RESOLVED_CTE = """
walk AS (
  SELECT id, parent AS cur, 1 AS depth FROM silver_comments
  UNION ALL
  SELECT w.id, i.parent, w.depth + 1 FROM walk w
  JOIN items i ON i.id = w.cur AND i.source = 'comment' WHERE w.depth < 51
),
roots AS (
  SELECT w.id, w.cur AS story_id, w.depth FROM walk w
  JOIN items i ON i.id = w.cur AND i.source = 'story' WHERE w.depth <= 50
),
resolved AS (
  SELECT q.*, r.story_id, CAST(r.depth AS INTEGER) AS depth
  FROM quality_scored q LEFT JOIN roots r ON q.id = r.id
)"""

KEYWORDS_CTE = f"""
sentences AS (
  SELECT id, "timestamp", unnest(s) AS sentence, generate_subscripts(s, 1) - 1 AS sentence_pos
  FROM (SELECT id, "timestamp",
               string_split(regexp_replace(text_clean, '([.!?]) ', '\\1' || chr(10), 'g'), chr(10))
               AS s FROM silver_comments)
),
toks AS (
  SELECT id, "timestamp", sentence_pos, unnest(t) AS token, generate_subscripts(t, 1) - 1 AS token_pos
  FROM (SELECT id, "timestamp", sentence_pos, regexp_extract_all(sentence, {TOKEN}) AS t FROM sentences)
),
normalized AS (
  SELECT *, regexp_replace(lower(token), '[^\\p{{L}}]', '', 'g') AS normalized FROM toks
),
kept AS (
  SELECT n.* FROM normalized n
  WHERE n.normalized <> '' AND lower(n.normalized) NOT IN (SELECT lower(word) FROM stop_words)
),
lemmatized AS (
  SELECT k.*, coalesce(l.lemma, k.normalized) AS lemma
  FROM kept k LEFT JOIN lemma_forms l ON l.form = k.normalized
),
keywords AS (
  SELECT id, "timestamp",
         CAST(row_number() OVER (PARTITION BY id ORDER BY sentence_pos, token_pos) - 1 AS INTEGER) AS pos,
         lemma AS keyword
  FROM lemmatized
)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n"


def _share(part: str, total: str, places: int = 2) -> str:
    scale = 10 ** places
    return f"CAST(((({200 * scale} * {part} + {total}) // (2 * {total})) / {float(scale)}) AS DOUBLE)"


S, C, SC, Q, I, R, K = (SILVER_STORIES_CTE, SILVER_COMMENTS_CTE, SCORED_CTE, QUALITY_CTE, ITEMS_CTE,
                        RESOLVED_CTE, KEYWORDS_CTE)

BY_DOMAIN = _with(S, C, SC) + f"""
SELECT s.domain, count(*) AS comment_count,
       CAST(count(*) FILTER (WHERE c.sentiment_result = 'pos') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE c.sentiment_result = 'neg') AS BIGINT) AS negative,
       {_share("count(*) FILTER (WHERE c.sentiment_result = 'pos')", "count(*)")} AS positive_pct
FROM scored c JOIN silver_stories s ON c.parent = s.id
WHERE s.domain IS NOT NULL AND s.domain <> ''
GROUP BY s.domain HAVING count(*) >= 5
ORDER BY comment_count DESC, s.domain ASC LIMIT 20"""

AUTHOR_SENTIMENT = _with(C, SC) + f"""
SELECT author, count(*) AS total_comments,
       count(*) FILTER (WHERE sentiment_result = 'pos') AS positive_count,
       count(*) FILTER (WHERE sentiment_result = 'neg') AS negative_count,
       {_share("count(*) FILTER (WHERE sentiment_result = 'pos')", "count(*)")} AS positive_ratio
FROM scored GROUP BY author HAVING count(*) >= 3"""

SENTIMENT_WINDOWS = _with(C, SC) + f"""
SELECT to_timestamp(b * 300) AS window_start, to_timestamp(b * 300 + 300) AS window_end,
       count(*) AS total_comments,
       count(*) FILTER (WHERE sentiment_result = 'pos') AS positive_count,
       count(*) FILTER (WHERE sentiment_result = 'neg') AS negative_count,
       {_share("count(*) FILTER (WHERE sentiment_result = 'pos')", "count(*)")} AS positive_ratio
FROM (SELECT *, CAST(floor(epoch(strptime("timestamp", '%Y-%m-%d %H:%M:%S')) / 300) AS BIGINT) AS b
      FROM scored WHERE "timestamp" IS NOT NULL)
GROUP BY b"""

ORACLE_SQL: dict[str, str] = {
    "silver_stories_build": _with(S) + "SELECT * FROM silver_stories",
    "silver_comments_build": _with(C) + "SELECT * FROM silver_comments",
    "gold_comments_sentiment": _with(C, SC) + "SELECT * FROM scored",
    "gold_sentiment_by_domain": BY_DOMAIN,
    "author_sentiment": AUTHOR_SENTIMENT,
    "author_rank": "SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY positive_ratio DESC, "
                   "total_comments DESC) AS INTEGER) AS rank FROM (" + AUTHOR_SENTIMENT
                   + ")) WHERE rank <= 20",
    "sentiment_distribution": _with(C, SC) + """
SELECT sentiment_result, count(*) AS count FROM scored GROUP BY sentiment_result""",
    "domains_by_volume": "SELECT domain, positive, negative FROM (" + BY_DOMAIN + """
) ORDER BY comment_count DESC, domain ASC LIMIT 15""",
    "most_positive_domains": "SELECT domain, comment_count, positive_pct FROM (" + BY_DOMAIN + """
) ORDER BY positive_pct DESC, domain ASC LIMIT 10""",
    "top_domains": _with(S) + """
SELECT domain, count(*) AS count FROM silver_stories WHERE domain IS NOT NULL AND domain <> ''
GROUP BY domain ORDER BY count DESC, domain ASC LIMIT 5""",
    "story_sentiment": _with(S, C, SC) + f"""
SELECT s.id AS story_id, s.title, s.domain, count(*) AS total_comments,
       count(*) FILTER (WHERE c.sentiment_result = 'pos') AS positive_count,
       count(*) FILTER (WHERE c.sentiment_result = 'neg') AS negative_count,
       {_share("count(*) FILTER (WHERE c.sentiment_result = 'pos')", "count(*)")} AS positive_ratio
FROM scored c JOIN silver_stories s ON c.parent = s.id GROUP BY s.id, s.title, s.domain""",
    "sentiment_windows_backfill": SENTIMENT_WINDOWS,
    "clean_page_text": f"""
SELECT page_id, {_clean('html')} AS text_clean, regexp_extract(url, {DOMAIN}, 1) AS domain FROM pages""",
    "story_features": _with(S) + """
SELECT id, author, title, url, domain, score, descendants AS comment_count, text_raw, text_clean,
       (url IS NOT NULL AND url <> '') AS has_url, text_clean <> '' AS has_text, type
FROM silver_stories_all""",
    "comment_features": _with(C, Q) + """
SELECT id, author, parent, text_raw, text_clean, word_count, char_count, has_text, has_replies,
       is_deleted, is_dead FROM features""",
    "comment_quality": _with(C, Q) + """
SELECT id, author, word_count, distinct_words, has_replies, points, quality_score FROM quality_scored""",
    "high_quality_comments": _with(C, Q) + """
SELECT id, author, word_count, quality_score, text_clean FROM quality_scored WHERE quality_score > 0.9""",
    "describe_stories": _with(S) + """
SELECT 'score' AS column_name, count(score) AS n, avg(score) AS mean, stddev_samp(score) AS stddev,
       CAST(min(score) AS DOUBLE) AS min, CAST(max(score) AS DOUBLE) AS max FROM silver_stories
UNION ALL
SELECT 'comment_count', count(descendants), avg(descendants), stddev_samp(descendants),
       CAST(min(descendants) AS DOUBLE), CAST(max(descendants) AS DOUBLE) FROM silver_stories""",
    "describe_comments": _with(C, Q) + """
SELECT 'word_count' AS column_name, count(word_count) AS n, avg(word_count) AS mean,
       stddev_samp(word_count) AS stddev, CAST(min(word_count) AS DOUBLE) AS min,
       CAST(max(word_count) AS DOUBLE) AS max FROM quality_scored
UNION ALL
SELECT 'quality_score', count(quality_score), avg(quality_score), stddev_samp(quality_score),
       min(quality_score), max(quality_score) FROM quality_scored""",
    "split_sentences": _with(C, K) + "SELECT id, CAST(sentence_pos AS INTEGER) AS sentence_pos, sentence FROM sentences",
    "tokenize_comments": _with(C, K) + """
SELECT id, CAST(sentence_pos AS INTEGER) AS sentence_pos, CAST(token_pos AS INTEGER) AS token_pos, token FROM toks""",
    "normalize_tokens": _with(C, K) + """
SELECT id, CAST(sentence_pos AS INTEGER) AS sentence_pos, CAST(token_pos AS INTEGER) AS token_pos, token, normalized
FROM normalized WHERE normalized <> ''""",
    "remove_stopwords": _with(C, K) + """
SELECT id, CAST(sentence_pos AS INTEGER) AS sentence_pos, CAST(token_pos AS INTEGER) AS token_pos, normalized FROM kept""",
    "lemmatize_tokens": _with(C, K) + """
SELECT id, CAST(sentence_pos AS INTEGER) AS sentence_pos, CAST(token_pos AS INTEGER) AS token_pos, normalized, lemma
FROM lemmatized""",
    "extract_keywords": _with(C, K) + "SELECT * FROM keywords",
    "keyword_counts": _with(C, K) + """
SELECT keyword, count(*) AS count FROM keywords WHERE length(keyword) >= 3 GROUP BY keyword""",
    "search_comments": _with(C, K) + """
, uses AS (SELECT id, keyword, count(*) AS f FROM keywords GROUP BY id, keyword),
sizes AS (SELECT id, count(*) AS l FROM keywords GROUP BY id),
corpus AS (SELECT count(*) AS n, avg(l) AS a FROM sizes),
words AS (SELECT keyword, count(*) AS c FROM uses GROUP BY keyword),
asked AS (
  SELECT DISTINCT phrase, coalesce(lemma, word) AS keyword FROM (
    SELECT phrase, regexp_replace(lower(unnest(regexp_extract_all(phrase, {TOKEN}))), '[^\\p{L}]', '', 'g') AS word
    FROM entity_phrases) LEFT JOIN lemma_forms ON form = word
  WHERE word <> '' AND word NOT IN (SELECT lower(s.word) FROM stop_words s)),
scored AS (
  SELECT phrase, id, round(sum(ln(1 + (n - c + 0.5) / (c + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 6) AS score
  FROM asked JOIN words USING (keyword) JOIN uses USING (keyword) JOIN sizes USING (id), corpus GROUP BY phrase, id)
SELECT phrase, CAST(rank AS INTEGER) AS rank, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, id) AS rank FROM scored) WHERE rank <= 10
""".replace("{TOKEN}", TOKEN),
    "gold_keywords": _with(C, K) + """
SELECT keyword, count(*) AS count FROM keywords WHERE length(keyword) >= 3 GROUP BY keyword
ORDER BY count DESC, keyword ASC LIMIT 50""",
    "top_stories": _with(S) + """
SELECT id, title, score, descendants AS comment_count, author FROM silver_stories
ORDER BY score DESC NULLS LAST, id ASC LIMIT 10""",
    "active_authors": _with(C) + """
SELECT author, count(*) AS comment_count FROM silver_comments GROUP BY author
ORDER BY comment_count DESC, author ASC NULLS LAST LIMIT 10""",
    "ingest_history": """
SELECT _batch_id AS version, max(_ingested_at) AS timestamp, 'WRITE' AS operation, count(*) AS num_rows
FROM bronze_stories GROUP BY _batch_id""",
    "layer_counts": _with(S, C) + """
SELECT 'bronze_stories' AS table_name, count(*) AS num_rows FROM bronze_stories
UNION ALL SELECT 'bronze_comments', count(*) FROM bronze_comments
UNION ALL SELECT 'silver_stories', count(*) FROM silver_stories
UNION ALL SELECT 'silver_comments', count(*) FROM silver_comments""",
    "bronze_as_of": """
SELECT * FROM bronze_comments WHERE _batch_id <= (
  SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY _batch_id)
  FROM (SELECT DISTINCT _batch_id FROM bronze_comments))""",
    "feed_stories": _with(I) + """
SELECT s.snapshot_id, CAST(s.rank AS INTEGER) AS rank, s.id FROM (
  SELECT snapshot_id, unnest(ids) AS id, generate_subscripts(ids, 1) AS rank FROM rank_snapshots) s
JOIN items i ON i.id = s.id
WHERE s.rank <= 100 AND i.source = 'story' AND i.type = 'story'""",
    "feed_comments": _with(I) + """
SELECT k.story_id, CAST(k.pos AS INTEGER) AS pos, k.id, i.type FROM (
  SELECT id AS story_id, unnest(kids) AS id, generate_subscripts(kids, 1) AS pos FROM items
  WHERE source = 'story' AND type = 'story') k
JOIN items i ON i.id = k.id WHERE k.pos <= 30""",
    "lookup_items": _with(I) + """
SELECT s.snapshot_id, CAST(s.pos AS INTEGER) AS pos, s.id, i.type, i."by", i."time" FROM (
  SELECT snapshot_id, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM rank_snapshots) s
JOIN items i ON i.id = s.id""",
    "unseen_items": _with(I) + """
SELECT snapshot_id, id FROM (
  SELECT s.snapshot_id, s.id, row_number() OVER (PARTITION BY s.id ORDER BY s.taken_at, s.snapshot_id) AS rn
  FROM (SELECT snapshot_id, taken_at, unnest(ids) AS id, generate_subscripts(ids, 1) AS rank
        FROM rank_snapshots) s
  JOIN items i ON i.id = s.id
  WHERE s.rank <= 100 AND i.source = 'story' AND i.type = 'story') WHERE rn = 1""",
    "resolve_story_id": _with(C, Q, I, R) + "SELECT id, story_id, depth FROM resolved",
    "story_comment_stats": _with(C, Q, I, R) + """
SELECT story_id, count(*) AS actual_comments, avg(word_count) AS avg_word_count,
       avg(points) / 1000.0 AS avg_quality
FROM resolved WHERE story_id IS NOT NULL GROUP BY story_id""",
    "stories_with_stats": _with(S, C, Q, I, R) + """
SELECT s.id, s.title, s.score, t.actual_comments, t.avg_word_count, t.avg_quality
FROM silver_stories s LEFT JOIN (
  SELECT story_id, count(*) AS actual_comments, avg(word_count) AS avg_word_count,
         avg(points) / 1000.0 AS avg_quality
  FROM resolved WHERE story_id IS NOT NULL GROUP BY story_id) t ON t.story_id = s.id""",
    "thread_descendants": _with(S, C, Q, I, R) + """
SELECT s.id AS story_id,
       (SELECT count(*) FROM silver_comments c WHERE c.parent = s.id) AS direct_comments,
       (SELECT count(*) FROM resolved r WHERE r.story_id = s.id) AS all_comments,
       s.descendants
FROM silver_stories s""",
    "top_story_discussions": _with(S, C, Q, I, R) + """
SELECT s.title, s.score, count(r.id) AS comment_count, avg(r.points) / 1000.0 AS avg_quality
FROM silver_stories s LEFT JOIN resolved r ON r.story_id = s.id
GROUP BY s.title, s.score
ORDER BY s.score DESC NULLS LAST, comment_count DESC, s.title ASC NULLS LAST LIMIT 10""",
    "quality_histogram": _with(C, Q) + """
, b AS (SELECT min(quality_score) AS lo, max(quality_score) AS hi FROM quality_scored),
binned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(CAST(floor((q.quality_score - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER) + 1, 20)
         END AS bin FROM quality_scored q, b)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 20 AS lo,
       b.lo + g.bin * (b.hi - b.lo) / 20 AS hi, count(binned.bin) AS count
FROM (SELECT unnest(generate_series(1, CASE WHEN (SELECT hi FROM b) = (SELECT lo FROM b) THEN 1 ELSE 20 END)) AS bin) g
CROSS JOIN b LEFT JOIN binned ON binned.bin = g.bin
GROUP BY g.bin, b.lo, b.hi""",
    "quality_density": _with(C, Q) + """
, st AS (SELECT count(*) AS n, stddev_samp(quality_score) AS sd, min(quality_score) AS lo,
                max(quality_score) AS hi FROM quality_scored),
grid AS (SELECT unnest(generate_series(0, 199)) AS point)
SELECT CAST(g.point AS INTEGER) AS point, st.lo + g.point * (st.hi - st.lo) / 199 AS x,
       sum(exp(-0.5 * pow((st.lo + g.point * (st.hi - st.lo) / 199 - q.quality_score)
                          / (st.sd * pow(st.n, -0.2)), 2))) / sqrt(2 * pi())
       / (st.n * st.sd * pow(st.n, -0.2)) AS density
FROM grid g CROSS JOIN st CROSS JOIN quality_scored q
WHERE st.n >= 2 AND st.sd > 0
GROUP BY g.point, st.lo, st.hi, st.n, st.sd""",
}


# The Silver comment stream keeps the first live copy of each id, not the newest.
SILVER_STREAM_CTE = f"""
silver_comments AS (
  SELECT id, author, parent, text_clean, "timestamp", _ingested_at FROM (
    SELECT *, "by" AS author, {_clean('text')} AS text_clean
    FROM bronze_comments
    WHERE id IS NOT NULL AND NOT coalesce(deleted, false) AND NOT coalesce(dead, false)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _batch_id ASC, _kafka_offset ASC,
                               {COMMENT_TIES}) = 1
  ) WHERE length(text_clean) > 0
)"""

# Windows close once the watermark (latest event time less 10 minutes) passes their end.
REAL_TIME_SENTIMENT = _with(SILVER_STREAM_CTE, SC) + f"""
, timed AS (SELECT *, epoch(strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS t FROM scored
           WHERE "timestamp" IS NOT NULL)
SELECT to_timestamp(b * 300) AS window_start, to_timestamp(b * 300 + 300) AS window_end,
       count(*) AS total_comments,
       count(*) FILTER (WHERE sentiment_result = 'pos') AS positive_count,
       count(*) FILTER (WHERE sentiment_result = 'neg') AS negative_count,
       {_share("count(*) FILTER (WHERE sentiment_result = 'pos')", "count(*)")} AS positive_ratio
FROM (SELECT *, CAST(floor(t / 300) AS BIGINT) AS b FROM timed)
GROUP BY b HAVING b * 300 + 300 <= (SELECT max(t) FROM timed) - 600"""

REAL_TIME_KEYWORDS = _with(SILVER_STREAM_CTE, K) + """
, occ AS (SELECT keyword, CAST(floor(epoch(strptime("timestamp", '%Y-%m-%d %H:%M:%S')) / 120) AS BIGINT) AS s
          FROM keywords WHERE "timestamp" IS NOT NULL),
spread AS (SELECT keyword, s - unnest([0, 1, 2, 3, 4]) AS w FROM occ)
SELECT to_timestamp(w * 120) AS window_start, to_timestamp(w * 120 + 600) AS window_end,
       keyword, count(*) AS count
FROM spread GROUP BY w, keyword"""

ORACLE_SQL.update({
    "silver_comment_stream": _with(SILVER_STREAM_CTE) + "SELECT * FROM silver_comments",
    "sentiment_real_time": REAL_TIME_SENTIMENT,
    "sentiment_timeline": "SELECT window_start, positive_ratio FROM (" + REAL_TIME_SENTIMENT + ")",
    "sentiment_totals": "SELECT CAST(sum(total_comments) AS BIGINT) AS total, "
                        "CAST(sum(positive_count) AS BIGINT) AS positive, "
                        "CAST(sum(negative_count) AS BIGINT) AS negative, "
                        f"CASE WHEN sum(total_comments) = 0 THEN 0.0 ELSE "
                        f"{_share('sum(positive_count)', 'sum(total_comments)', 1)} END AS positive_pct, "
                        f"CASE WHEN sum(total_comments) = 0 THEN 0.0 ELSE "
                        f"{_share('sum(negative_count)', 'sum(total_comments)', 1)} END AS negative_pct "
                        "FROM (" + REAL_TIME_SENTIMENT + ")",
    "keywords_real_time": REAL_TIME_KEYWORDS,
    "trending_keywords": """
SELECT window_start, CAST(rank AS INTEGER) AS rank, keyword, count FROM (
  SELECT window_start, keyword, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, keyword ASC) AS rank
  FROM (""" + REAL_TIME_KEYWORDS + ")) WHERE rank <= 20",
})


ORACLE_SQL.update({
    "domain_sentiment_daily": _with(S, C, SC) + f"""
SELECT CAST(strptime(c."timestamp", '%Y-%m-%d %H:%M:%S') AS DATE) AS day, s.domain,
       count(*) AS comment_count,
       count(*) FILTER (WHERE c.sentiment_result = 'pos') AS positive,
       count(*) FILTER (WHERE c.sentiment_result = 'neg') AS negative,
       {_share("count(*) FILTER (WHERE c.sentiment_result = 'pos')", "count(*)")} AS positive_pct
FROM scored c JOIN silver_stories s ON c.parent = s.id
WHERE s.domain IS NOT NULL AND s.domain <> '' AND c."timestamp" IS NOT NULL
GROUP BY 1, 2""",
    "reply_pairs": _with(C, I) + """
SELECT c.author, i."by" AS parent_author, count(*) AS replies
FROM silver_comments c JOIN items i ON i.id = c.parent
GROUP BY c.author, parent_author""",
})


ORACLE_SQL.update({
    "ingest_lag": f"""WITH first_live AS (
  SELECT "timestamp", _ingested_at, text_clean FROM (
    SELECT *, {_clean('text')} AS text_clean FROM bronze_comments
    WHERE id IS NOT NULL AND NOT coalesce(deleted, false) AND NOT coalesce(dead, false))
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY _batch_id, _kafka_offset, {COMMENT_TIES}) = 1)
""" + """
, lagged AS (
  SELECT epoch(_ingested_at) - epoch(strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS lag
  FROM first_live
  WHERE length(text_clean) > 0 AND "timestamp" IS NOT NULL AND _ingested_at IS NOT NULL),
bucketed AS (
  SELECT CASE WHEN lag < 600 THEN 1 WHEN lag < 3600 THEN 2 WHEN lag < 21600 THEN 3
              WHEN lag < 86400 THEN 4 WHEN lag < 259200 THEN 5 ELSE 6 END AS bucket_order
  FROM lagged),
names AS (SELECT * FROM (VALUES (1, 'under 10m'), (2, '10m to 1h'), (3, '1h to 6h'),
                               (4, '6h to 1d'), (5, '1d to 3d'), (6, '3d or more')) t(bucket_order, bucket)),
counted AS (
  SELECT n.bucket_order, n.bucket, count(b.bucket_order) AS comments
  FROM names n LEFT JOIN bucketed b ON b.bucket_order = n.bucket_order
  GROUP BY n.bucket_order, n.bucket)
SELECT CAST(bucket_order AS INTEGER) AS bucket_order, bucket, comments,
       CASE WHEN sum(comments) OVER () = 0 THEN 0.0 ELSE
       CAST(((20000 * comments + sum(comments) OVER ()) // (2 * sum(comments) OVER ())) / 100.0
            AS DOUBLE) END AS share_pct
FROM counted""",
})


# After the merge the table equals a full rebuild of Silver comments.
ORACLE_SQL["silver_upsert_increment"] = ORACLE_SQL["silver_comments_build"]


LISTED_CTE = """
listed AS (
  SELECT snapshot_id, taken_at, unnest(ids) AS id, generate_subscripts(ids, 1) AS rank
  FROM rank_snapshots)"""

ORACLE_SQL["front_page_life"] = _with(SILVER_STORIES_CTE, LISTED_CTE) + """
SELECT s.id, any_value(s.title) AS title, count(DISTINCT snapshot_id) AS snapshots,
       min(taken_at) AS first_seen, max(taken_at) AS last_seen, CAST(min(rank) AS INTEGER) AS best_rank,
       arg_min(taken_at, (rank, taken_at)) AS best_at,
       CAST(floor((epoch(min(taken_at)) - epoch(strptime(any_value(s."timestamp"), '%Y-%m-%d %H:%M:%S')))
                  / 60) AS BIGINT) AS minutes_to_front
FROM listed JOIN silver_stories s USING (id) GROUP BY s.id"""

ORACLE_SQL["story_history"] = f"""
WITH copies AS (
  SELECT * FROM bronze_stories WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, _kafka_offset, _batch_id ORDER BY {STORY_TIES}) = 1),
compared AS (
  SELECT *, row(title, url, text, score, descendants) AS state, lag(state) OVER w AS previous,
         row_number() OVER w AS place
  FROM copies WINDOW w AS (PARTITION BY id ORDER BY _kafka_offset, _batch_id)),
changed AS (SELECT * FROM compared WHERE place = 1 OR state IS DISTINCT FROM previous)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, title, url, text, score, descendants,
       _ingested_at AS valid_from, lead(_ingested_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY id ORDER BY place)"""

ORACLE_SQL["author_retention"] = _with(SILVER_COMMENTS_CTE) + """,
days AS (
  SELECT DISTINCT author, CAST(substr("timestamp", 1, 10) AS DATE) AS day FROM silver_comments
  WHERE author IS NOT NULL AND "timestamp" IS NOT NULL),
placed AS (SELECT author, day, min(day) OVER (PARTITION BY author) AS first_day FROM days),
new AS (SELECT first_day, count(DISTINCT author) AS newcomers FROM placed GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, newcomers, count(*) AS active,
       count(*) / newcomers AS share
FROM placed JOIN new USING (first_day) GROUP BY first_day, day, newcomers"""

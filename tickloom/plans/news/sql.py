"""What the news jobs return, in DuckDB SQL over the input tables."""

from tickloom.functions.sql import DAY_PATTERN, ascii_lower, wall_time
from tickloom.plans.news.reports import MARKET_KEYWORDS
from tickloom.plans.ticks.sql import DAILY_CLOSES

_SCORED_TEXT = (
    "coalesce(nullif(content, ''), nullif(description, ''), nullif(title, ''))"
)
_HAS_STORY_KEY = "title IS NOT NULL AND published_at <> ''"

ARTICLES = f"""
SELECT page_id, article_no::INT AS article_no, fetched_at::DATE AS fetch_date, a.title AS title,
       a.description AS description, a.content AS content, a.published_at AS published_at,
       a.source.name AS source, a.url AS url, {_SCORED_TEXT} AS scored_text
FROM (
    SELECT *, unnest(articles) AS a, generate_subscripts(articles, 1) AS article_no
    FROM news_pages WHERE status = 'ok'
) WHERE a IS NOT NULL
"""

STORED_ARTICLES = f"""
SELECT * FROM ({ARTICLES}) WHERE {_HAS_STORY_KEY}
QUALIFY row_number() OVER (
    PARTITION BY published_at, title ORDER BY page_id DESC, article_no DESC) = 1
"""

LANDED_ARTICLES = f"""
SELECT * EXCLUDE scored_text
         REPLACE (coalesce(description, '') AS description, coalesce(content, '') AS content)
FROM ({ARTICLES})
"""

_DOCUMENTS = """
SELECT file_id, CASE
           WHEN json_type(doc) = 'OBJECT' THEN [doc]
           WHEN json_type(doc) = 'ARRAY'
                AND len([t FOR t IN json_type(doc, '$[*]') IF t <> 'OBJECT']) = 0
           THEN json_extract(doc, '$[*]')
       END AS records,
       if(records IS NULL, 'corrupt', lower(json_type(doc))) AS shape
FROM (SELECT file_id, try_cast(body AS JSON) AS doc FROM news_files)
"""

DOCUMENT_RECORDS = f"""
SELECT file_id, record_no::INT AS record_no, r ->> 'title' AS title,
       r ->> 'description' AS description, r ->> 'content' AS content,
       r ->> 'published_at' AS published_at, r ->> 'source' AS source, r ->> 'url' AS url,
       r ->> 'language' AS language
FROM (
    SELECT file_id, unnest(records) AS r, generate_subscripts(records, 1) AS record_no
    FROM ({_DOCUMENTS})
)
"""

DOCUMENT_VALIDATION = f"""
SELECT file_id, shape, count(record_no) AS n_records,
       count(coalesce(title, description, content)) AS n_valid, n_records - n_valid AS n_blank,
       count(coalesce(title, description, content))
           FILTER (title IS NULL OR coalesce(published_at, '') = '') AS n_unkeyed
FROM ({_DOCUMENTS}) LEFT JOIN ({DOCUMENT_RECORDS}) USING (file_id) GROUP BY file_id, shape
"""

# The two impact tables without the impact itself, which is the scorer's to word.
STORIES_FROM_PAGES = f"""
SELECT published_at, title, description, content, source, url, fetch_date,
       coalesce({_SCORED_TEXT}, 'Aucun contenu disponible') AS scored_text
FROM ({LANDED_ARTICLES}) WHERE {_HAS_STORY_KEY}
QUALIFY row_number() OVER (
    PARTITION BY published_at, title ORDER BY fetch_date DESC, page_id DESC, article_no DESC) = 1
"""

STORIES_FROM_DOCUMENTS = f"""
SELECT published_at, title, description, content, source, url, {_SCORED_TEXT} AS scored_text
FROM ({DOCUMENT_RECORDS}) WHERE {_HAS_STORY_KEY}
QUALIFY row_number() OVER (
    PARTITION BY published_at, title ORDER BY file_id DESC, record_no DESC) = 1
"""

PAGINATION_AUDIT = """
WITH searches AS (
    SELECT fetch_id, min(coalesce(total_results, 0)) FILTER (status = 'ok') AS announced,
           count(*) FILTER (status <> 'ok') AS n_failed,
           coalesce(list(page_no) FILTER (status = 'ok'), []) AS fetched,
           coalesce(sum(len(articles)) FILTER (status = 'ok'), 0)::BIGINT AS n_articles
    FROM news_pages GROUP BY fetch_id
), expected AS (
    SELECT *, if(announced IS NULL, NULL, least(greatest(ceil(announced / 10), 0), 10))::INT
        AS expected_pages
    FROM searches
)
SELECT fetch_id, expected_pages, n_failed,
       len([n FOR n IN range(1, expected_pages + 1) IF NOT list_contains(fetched, n)]) AS n_missing,
       len(fetched) - len(list_distinct(fetched)) AS n_repeated, n_articles,
       coalesce(n_failed = 0 AND n_missing = 0, false) AS complete
FROM expected
"""

KEYWORD_MATCHES = f"""
SELECT page_id, article_no, title, len(found)::INT AS n_keywords,
       array_to_string(found, ' OR ') AS keywords
FROM (
    SELECT *, [k FOR k IN {list(MARKET_KEYWORDS)}
               IF contains({ascii_lower("title")}, lower(k))
               OR contains({ascii_lower("description")}, lower(k))
               OR contains({ascii_lower("content")}, lower(k))] AS found
    FROM ({ARTICLES})
) WHERE len(found) > 0
"""

# Exact where the job estimates.
STORIES_PER_SOURCE = f"""
SELECT source, count(*) AS n_articles, count(DISTINCT (published_at, title)) AS approx_stories
FROM ({ARTICLES}) WHERE source IS NOT NULL AND title IS NOT NULL AND published_at IS NOT NULL
GROUP BY source
"""

CLOSES_WITH_STORY_COUNTS = f"""
WITH stories AS (
    SELECT {wall_time("left(published_at, 10)", DAY_PATTERN)}::DATE AS day,
           count(DISTINCT (published_at, title)) AS n
    FROM ({ARTICLES}) WHERE title IS NOT NULL GROUP BY 1
)
SELECT closes.*, coalesce(same.n, 0) AS n_stories, coalesce(earlier.n, 0) AS n_stories_day_before
FROM ({DAILY_CLOSES}) closes
LEFT JOIN stories same ON same.day = trade_date
LEFT JOIN stories earlier ON earlier.day = trade_date - 1
"""

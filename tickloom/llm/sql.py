"""DuckDB reference SQL defining the expected results of the exact corpus queries."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

SIMILARITY_CLASSES = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id,
           translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (
        SELECT doc_id, unnest([
            concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
            FOR i IN generate_series(1, greatest(len(words) - 3, 1))
        ]) AS shingle
        FROM worded WHERE len(words) > 0
    )
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH {_WORDS_CTE},
lines AS (
    SELECT doc_id, source, line,
           regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+')
               AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM worded)
    WHERE len(normalised) > 0
),
frequent AS (
    SELECT source, normalised, true AS is_frequent FROM lines GROUP BY source, normalised
    HAVING count(DISTINCT doc_id) > 5 AND 100 * count(DISTINCT doc_id)
        > (SELECT count(*) FROM worded WHERE worded.source IS NOT DISTINCT FROM lines.source)
),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(is_frequent) AS n_removed_lines,
           sum(len(lines.normalised)) FILTER (is_frequent)::BIGINT AS n_removed_words
    FROM lines LEFT JOIN frequent
        ON lines.source IS NOT DISTINCT FROM frequent.source
        AND lines.normalised = frequent.normalised
    GROUP BY doc_id
),
repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([
                   concat_ws(' ', words[i], words[i + 1], words[i + 2])
                   FOR i IN range(1, len(words) - 1)
               ]) AS three
        FROM worded
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
by_windows AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(n_removed_words, 0) <= 50 * n_words AS kept,
       coalesce(n_removed_lines, 0) AS n_removed_lines,
       coalesce(n_removed_words, 0) AS n_removed_words
FROM worded LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)
"""

"""DuckDB SQL equivalents of the log checks, run against the input tables."""

from tickloom.functions.sql import ascii_lower

_LOWERCASE_LINE = ascii_lower("line_text")

ERRORS_PER_FILE = f"""
SELECT log_path, count(*) AS n_lines, count(*) FILTER (is_match) AS n_matches,
       min(line_no) FILTER (is_match) AS first_line_no,
       arg_min(line_text, line_no) FILTER (is_match) AS first_line_text, n_matches > 0 AS alert
FROM (SELECT *, regexp_matches({_LOWERCASE_LINE}, 'error|exception|traceback') AS is_match FROM job_logs)
GROUP BY log_path
"""

ERROR_CONTEXT = f"""
WITH near AS (
    SELECT *, contains({_LOWERCASE_LINE}, 'error') AS is_match FROM job_logs
    QUALIFY bool_or(is_match) OVER (
        PARTITION BY log_path ORDER BY line_no RANGE BETWEEN 20 PRECEDING AND 20 FOLLOWING)
), runs AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY log_path ORDER BY line_no) AS run FROM near
)
SELECT * EXCLUDE run, dense_rank() OVER (PARTITION BY log_path ORDER BY run) AS block_no FROM runs
"""

# Omits the payload column because its heading is free text.
ERROR_EXCERPTS = f"""
WITH blocks AS (
    SELECT log_path, block_no, count(*) FILTER (is_match) AS n_matches, count(*) AS n_lines,
           string_agg(line_text, chr(10) ORDER BY line_no) AS text
    FROM ({ERROR_CONTEXT}) GROUP BY log_path, block_no
), files AS (
    SELECT log_path, sum(n_matches)::BIGINT AS n_matches, sum(n_lines)::BIGINT AS n_context_lines,
           string_agg(text, chr(10) || '--' || chr(10) ORDER BY block_no) AS text
    FROM blocks GROUP BY log_path
)
SELECT log_path, n_matches, n_context_lines,
       left(text, list_max([n FOR n IN range(1901) IF strlen(left(text, n)) <= 1900])) AS excerpt,
       strlen(text) > 1900 AS truncated
FROM files
"""

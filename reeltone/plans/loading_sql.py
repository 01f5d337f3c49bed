"""SQL equivalents of the queries in :mod:`reeltone.plans.loading`."""

from reeltone.plans.inputs_sql import (
    DECIMAL,
    DELIVERED_RATINGS,
    INTEGER,
    RATINGS,
    latest,
)

_FEATURE_LINES = """
split AS (
    SELECT file_id, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS cells
    FROM feature_lines),
complete AS (
    SELECT data.* FROM split data JOIN split head USING (file_id)
    WHERE head.line_no = 1 AND data.line_no > 4 AND len(data.cells) = len(head.cells))"""

_IS_NUMBER = (
    f"regexp_full_match(cell, ' *{DECIMAL} *') AND isfinite(try_cast(cell AS DOUBLE))"
)

FEATURE_CSV_LOAD = f"""
WITH {_FEATURE_LINES}
SELECT file_id, line_no, try_cast(cells[1] AS BIGINT) AS track_id,
       [try_cast(cell AS DOUBLE) FOR cell IN cells[2:]] AS features
FROM complete
WHERE regexp_full_match(cells[1], ' *{INTEGER} *') AND track_id IS NOT NULL
  AND len([cell FOR cell IN cells[2:] IF {_IS_NUMBER}]) = len(cells) - 1"""

FEATURE_CELL_AUDIT = f"""
WITH {_FEATURE_LINES},
headings AS (
    SELECT file_id, place, string_agg(cell, '_' ORDER BY line_no) AS name
    FROM (SELECT *, unnest(cells) AS cell, unnest(range(len(cells))) AS place FROM split)
    WHERE line_no IN (1, 2, 3) AND place > 0 GROUP BY ALL HAVING count(*) = 3),
judged AS (
    SELECT file_id, place, cell, CASE WHEN {_IS_NUMBER} THEN try_cast(cell AS DOUBLE) END AS value
    FROM (SELECT *, unnest(cells) AS cell, unnest(range(len(cells))) AS place FROM complete))
SELECT name, count(value) AS n_good, count(*) FILTER (trim(cell, ' ') = '') AS n_empty,
       count(*) FILTER (value IS NULL AND trim(cell, ' ') <> '') AS n_bad,
       min(value) AS min_value, max(value) AS max_value
FROM judged JOIN headings USING (file_id, place) GROUP BY name"""

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

_TYPE_INFERRED_CELLS = f"""
quoted AS MATERIALIZED (
    SELECT *, [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(record || ',', '({_FIELD}),', 1)] AS fields
    FROM (SELECT *, regexp_replace(line, '^\ufeff|\\r$', '', 'g') AS record FROM (
        SELECT 'rating_lines' AS source, * FROM rating_lines
        UNION ALL SELECT 'movie_lines', * FROM movie_lines))
    WHERE regexp_full_match(record, '{_FIELD}(?:,{_FIELD})*')),
headings AS MATERIALIZED (
    SELECT source, file_id, record AS header, len(fields) AS width, column_name, min(place) AS place
    FROM (SELECT *, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS place
          FROM quoted WHERE line_no = 1)
    GROUP BY ALL),
voted AS (
    SELECT *, CASE WHEN 2 * count(number) OVER named <= count(nullif(cell, '')) OVER named
                   THEN 'string'
                   WHEN bool_or(number IS NOT NULL AND regexp_matches(cell, '[.eE]')) OVER named
                   THEN 'double' ELSE 'bigint' END AS data_type
    FROM (SELECT source, file_id, line_no, column_name, fields[place] AS cell,
                 CASE WHEN {_IS_NUMBER} THEN try_cast(cell AS DOUBLE) END AS number
          FROM quoted JOIN headings USING (source, file_id)
          WHERE line_no > 1 AND record NOT IN ('', header) AND len(fields) = width)
    WINDOW named AS (PARTITION BY source, column_name)),
typed AS (
    SELECT *, CASE WHEN data_type = 'bigint' AND number IS NOT NULL
                   THEN try_cast(cell AS BIGINT) END AS long_value,
           CASE WHEN data_type = 'double' THEN number END AS double_value,
           CASE WHEN data_type = 'string' THEN nullif(cell, '') END AS string_value,
           cell <> '' AND long_value IS NULL AND double_value IS NULL AND string_value IS NULL
               AS is_bad
    FROM voted)"""

INFERRED_CSV_LOAD = f"""
WITH {_TYPE_INFERRED_CELLS}
SELECT source, file_id, line_no, column_name, data_type, is_bad,
       long_value, double_value, string_value
FROM typed"""

INFERRED_CSV_SCHEMA = f"""
WITH {_TYPE_INFERRED_CELLS},
named AS (
    SELECT source, column_name, count(*) AS n_files,
           row_number() OVER (PARTITION BY source ORDER BY min([file_id, place])) AS turn
    FROM headings GROUP BY source, column_name)
SELECT source, (turn - 1)::INT AS position, column_name,
       coalesce(data_type, 'string') AS data_type,
       n_files, count(cell) AS n_cells, count(*) FILTER (cell = '') AS n_empty,
       count(number) AS n_numbers, count(*) FILTER (is_bad) AS n_bad
FROM named LEFT JOIN typed USING (source, column_name) GROUP BY ALL"""

RATINGS_UPSERT = f"""
WITH {RATINGS}, {DELIVERED_RATINGS},
merged AS ({latest("(FROM ratings UNION ALL BY NAME FROM delivered)")})
SELECT merged.*,
       CASE WHEN kept.rating IS NULL THEN 'inserted'
            WHEN kept.rating <> merged.rating OR kept.rated_at <> merged.rated_at THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged LEFT JOIN kept USING (user_id, movie_id)"""

"""SQL equivalents of the queries in :mod:`reeltone.plans.features`."""

from reeltone.plans.inputs_sql import NEW_VECTORS, IS_VALID_VECTOR, VECTORS

TRACK_COVERAGE_AUDIT = f"""
SELECT CASE WHEN t.track_id IS NULL THEN '(no metadata)' ELSE coalesce(t.subset, '(none)') END
       AS subset,
       CASE WHEN f.track_id IS NULL THEN 'no_row' WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> 208 THEN 'wrong_length' WHEN {IS_VALID_VECTOR} THEN 'clean'
            ELSE 'bad_cell' END AS status,
       count(*) AS n_tracks, count(genre_top) AS n_with_genre
FROM tracks t FULL JOIN track_features f ON t.track_id = f.track_id GROUP BY 1, 2"""

FEATURE_CHUNKS = f"""
SELECT place // 1000 AS chunk_no, count(*) AS n_rows, count(*) FILTER (is_clean) AS n_clean,
       arg_min(track_id, place) AS first_track_id, arg_max(track_id, place) AS last_track_id
FROM (
    SELECT track_id, {IS_VALID_VECTOR} AS is_clean,
           row_number() OVER (ORDER BY batch_no, track_id) - 1 AS place
    FROM track_features)
GROUP BY chunk_no"""

SUBSET_FEATURES = f"""
WITH {VECTORS}
SELECT track_id, features[1:96] || features[109:180] || features[193:208] AS features
FROM vectors JOIN tracks USING (track_id) WHERE subset = 'small'"""

STANDARDIZE_FEATURES = f"""
WITH {VECTORS},
scores AS (
    SELECT track_id, dim,
           CASE WHEN min(value) OVER per_dim = max(value) OVER per_dim THEN 0
                ELSE (value - avg(value) OVER per_dim) / stddev_pop(value) OVER per_dim END AS z
    FROM (SELECT track_id, unnest(range(208)) AS dim, unnest(features) AS value FROM vectors)
    WINDOW per_dim AS (PARTITION BY dim))
SELECT track_id, list(z ORDER BY dim) AS features FROM scores GROUP BY track_id"""

FEATURE_SCREENING = f"""
WITH {VECTORS},
cells AS MATERIALIZED (
    SELECT track_id, unnest(range(208))::INT AS dim, unnest(features) AS value FROM vectors),
columns AS MATERIALIZED (
    SELECT dim, min(value) < max(value) AS varies, stddev_pop(value) AS deviation,
           list(value - mean ORDER BY track_id) AS centred, max(n_alike) / count(*) AS top_share,
           100 * max(n_alike) >= 95 * count(*) AS is_flat
    FROM (SELECT *, avg(value) OVER (PARTITION BY dim) AS mean,
                 count(*) OVER (PARTITION BY dim, value) AS n_alike FROM cells)
    GROUP BY dim),
twins AS (
    SELECT a.dim, b.dim AS twin_dim, list_cosine_similarity(a.centred, b.centred) AS correlation
    FROM columns a JOIN columns b ON a.dim <> b.dim WHERE a.varies AND b.varies
    QUALIFY row_number() OVER (
        PARTITION BY a.dim ORDER BY round(abs(correlation), 9) DESC, b.dim) = 1),
shares AS (
    SELECT dim, sum((genre_mean - mean) ** 2) / sum((value - mean) ** 2) AS genre_share
    FROM (SELECT dim, value, avg(value) OVER (PARTITION BY dim) AS mean,
                 avg(value) OVER (PARTITION BY dim, genre_top) AS genre_mean
          FROM cells JOIN tracks USING (track_id) WHERE genre_top IS NOT NULL)
    GROUP BY dim HAVING min(value) < max(value))
SELECT dim, if(varies, deviation, 0) AS stddev, top_share, is_flat, twin_dim,
       correlation AS twin_correlation, genre_share
FROM columns LEFT JOIN twins USING (dim) LEFT JOIN shares USING (dim)"""

FEATURE_DRIFT = f"""
WITH {VECTORS}, {NEW_VECTORS},
cells AS (
    SELECT unnest(range(208))::INT AS dim, unnest(features) AS stored, NULL AS new FROM vectors
    UNION ALL SELECT unnest(range(208))::INT, NULL, unnest(features) FROM fresh),
gaps AS (
    SELECT *, count(stored) OVER upto / count(stored) OVER whole
              - count(new) OVER upto / count(new) OVER whole AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY dim), upto AS (PARTITION BY dim ORDER BY coalesce(stored, new)))
SELECT dim, count(stored) AS n_stored, count(new) AS n_new, max(abs(gap)) AS ks,
       CASE WHEN min(stored) < max(stored)
            THEN (avg(new) - avg(stored)) / stddev_pop(stored) END AS shift
FROM gaps GROUP BY dim HAVING n_stored > 0 AND n_new > 0"""

"""Reference SQL for the queries in :mod:`reeltone.plans.cluster_reports`."""

from reeltone.plans.inputs_sql import CELLS, MEMBERS

_GENRE_COUNTS = f"""{MEMBERS},
labelled AS (
    SELECT track_id, cluster_id, genre_top AS genre FROM members LEFT JOIN tracks USING (track_id)),
counts AS (
    SELECT cluster_id, genre, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY cluster_id) AS in_cluster,
           sum(count(*)) OVER (PARTITION BY genre) AS in_genre, sum(count(*)) OVER () AS in_all
    FROM labelled WHERE genre IS NOT NULL GROUP BY cluster_id, genre)"""

CLUSTER_GROWTH = f"""
WITH {MEMBERS},
grid AS (SELECT DISTINCT cluster_id, batch_no FROM centres, vectors)
SELECT cluster_id, batch_no, count(track_id) AS n_new,
       count(*) FILTER (distance > 1420) AS n_outliers,
       (sum(count(track_id)) OVER (PARTITION BY cluster_id ORDER BY batch_no))::BIGINT AS n_total
FROM grid LEFT JOIN members USING (cluster_id, batch_no) GROUP BY cluster_id, batch_no"""

CLUSTER_SCATTER = f"""
WITH {MEMBERS}
SELECT 'point' AS kind, track_id AS id, cluster_id, features[1] AS x, features[2] AS y FROM members
UNION ALL
SELECT 'centroid', cluster_id, cluster_id, avg(features[1]), avg(features[2])
FROM members GROUP BY cluster_id"""

CLUSTER_TOP_FEATURES = f"""
WITH {CELLS},
overall AS (
    SELECT dim, avg(value) AS middle, stddev_pop(value) AS scale FROM cells
    GROUP BY dim HAVING min(value) < max(value))
SELECT cluster_id,
       (row_number() OVER (
           PARTITION BY cluster_id ORDER BY round(abs((mean - middle) / scale), 9) DESC, dim
       ))::INT AS rank,
       dim, feature || '_' || statistic || '_' || band AS name, (mean - middle) / scale AS z
FROM positions JOIN overall USING (dim) LEFT JOIN feature_names USING (dim) QUALIFY rank <= 5"""

CLUSTER_RADIUS_DENSITY = f"""
WITH {CELLS}
SELECT *, avg(density) OVER () AS mean_density FROM (
    SELECT cluster_id, count(*) AS n, max(distance) AS radius,
           first(track_id ORDER BY round(distance, 6) DESC, track_id) AS farthest_track_id,
           n / nullif(pi() * radius ** 2, 0) AS density
    FROM radial GROUP BY cluster_id)"""

CLUSTER_SEPARATION = f"""
WITH {CELLS},
clusters AS (
    SELECT cluster_id, mean, count(*) AS n, avg(distance) AS scatter
    FROM radial JOIN means USING (cluster_id) GROUP BY ALL),
rivals AS (
    SELECT a.cluster_id, a.n, a.scatter, b.cluster_id AS rival_id,
           (a.scatter + b.scatter) / list_distance(a.mean, b.mean) AS overlap
    FROM clusters a LEFT JOIN clusters b ON a.mean <> b.mean
    QUALIFY row_number() OVER (PARTITION BY a.cluster_id ORDER BY overlap DESC, rival_id) = 1)
SELECT *, avg(overlap) OVER () AS davies_bouldin FROM rivals"""

VARIANCE_SCALED_OUTLIERS = f"""
WITH {CELLS}
SELECT track_id, cluster_id, (count(*) FILTER (varies))::INT AS n_dims,
       sqrt(sum(if(varies, ((value - mean) / deviation) ** 2, 0))) AS score,
       score > 2 * sqrt(n_dims) AS is_outlier
FROM cells JOIN positions USING (cluster_id, dim) GROUP BY track_id, cluster_id"""

CLUSTER_DIAMETER = f"""
WITH {MEMBERS}
SELECT cluster_id, count(DISTINCT a.track_id) AS n,
       max(list_distance(a.features, b.features)) AS diameter
FROM members a JOIN members b USING (cluster_id) GROUP BY cluster_id"""

SILHOUETTE_SCORES = f"""
WITH {MEMBERS},
small AS (SELECT members.* FROM members JOIN tracks USING (track_id) WHERE subset = 'small'),
to_clusters AS (
    SELECT a.track_id, a.cluster_id = b.cluster_id AS is_own,
           avg(list_distance(a.features, b.features)) AS mean
    FROM small a JOIN small b ON a.track_id <> b.track_id
    GROUP BY a.track_id, a.cluster_id, b.cluster_id),
sides AS (
    SELECT track_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b
    FROM to_clusters GROUP BY track_id)
SELECT track_id, cluster_id, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette,
       avg(silhouette) OVER () AS mean_silhouette
FROM small LEFT JOIN sides USING (track_id)"""

MEMBER_LABELS = f"WITH {_GENRE_COUNTS} SELECT * FROM labelled WHERE genre IS NOT NULL"

CLUSTER_GENRE_COUNTS = f"""
WITH {_GENRE_COUNTS}
SELECT cluster_id, genre, n, (n / in_cluster) / (in_genre / in_all) AS lift FROM counts"""

CLUSTER_GENRE_SHARES = f"""
WITH {_GENRE_COUNTS}
SELECT cluster_id, if(10 * counts.n >= in_cluster, genre, 'Others') AS slice,
       sum(counts.n)::BIGINT AS n, 100 * sum(counts.n) / max(in_cluster) AS pct
FROM counts GROUP BY 1, 2"""

CLUSTER_GENRE_AGREEMENT = f"""
WITH {_GENRE_COUNTS},
joint AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS size, sum(n * (n - 1) / 2) AS together,
           sum(n / in_all * ln(n * in_all / (in_cluster * in_genre))) AS information
    FROM counts),
margins AS (
    SELECT side, -sum(n / size * ln(n / size)) AS entropy, sum(n * (n - 1) / 2) AS together,
           sum(commonest) AS commonest
    FROM joint, (
        SELECT grouping(cluster_id) AS side, sum(n) AS n, max(n) AS commonest
        FROM counts GROUP BY GROUPING SETS (cluster_id, genre))
    GROUP BY side),
both_sides AS (
    SELECT avg(entropy) AS entropy, avg(together) AS at_best, product(together) AS product,
           max(commonest) FILTER (side = 0) AS commonest
    FROM margins)
SELECT size AS n, commonest / size AS purity, information / nullif(entropy, 0) AS nmi,
       (together - by_chance) / nullif(at_best - by_chance, 0) AS adjusted_rand
FROM (SELECT *, product / nullif(size * (size - 1) / 2, 0) AS by_chance FROM joint, both_sides)"""

FILL_MISSING_GENRES = f"""
WITH {_GENRE_COUNTS},
majority AS (
    FROM counts QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, genre) = 1)
SELECT track_id, cluster_id, majority.genre, n / in_cluster AS confidence
FROM labelled LEFT JOIN majority USING (cluster_id) WHERE labelled.genre IS NULL"""

"""SQL equivalents of the queries in :mod:`reeltone.plans.clustering`."""

from reeltone.plans.inputs_sql import CELLS, NEW_VECTORS, MEMBERS, VECTORS

SEED_CENTROIDS = f"WITH {MEMBERS} SELECT * FROM centres"

SEED_EXEMPLARS = f"""
WITH {VECTORS}
SELECT number::INT AS cluster_id,
       (row_number() OVER (
           PARTITION BY number ORDER BY md5('42:' || number || ':' || track_id)))::INT AS draw_no,
       track_id
FROM vectors, range(16) clusters(number) QUALIFY draw_no <= 10"""

CENTROID_DISTANCES = f"WITH {MEMBERS} SELECT * FROM distances"

ASSIGN_NEAREST = f"""
WITH {MEMBERS}
SELECT track_id, cluster_id, distance, distance > 1420 AS is_outlier FROM members"""

CLUSTER_SUMMARIES = f"""
WITH {CELLS}
SELECT cluster_id, dim, count(*) AS n, sum(value) AS value_sum, sum(value * value) AS square_sum,
       avg(value) AS centroid
FROM cells GROUP BY ALL"""

ABSORB_NEW_TRACKS = f"""
WITH {CELLS}, {NEW_VECTORS},
everyone AS (
    SELECT cluster_id, features, 'old' AS fate FROM members
    UNION ALL
    SELECT cluster_id, features, if(list_distance(features, mean) > 1420, 'outlier', 'added')
    FROM fresh, means
    QUALIFY row_number() OVER (
        PARTITION BY track_id ORDER BY list_distance(features, mean), cluster_id) = 1),
centroids AS (
    SELECT cluster_id, list(mean ORDER BY dim) AS centroid FROM (
        SELECT cluster_id, dim, avg(value) AS mean FROM (
            SELECT cluster_id, unnest(range(208)) AS dim, unnest(features) AS value
            FROM everyone WHERE fate <> 'outlier')
        GROUP BY ALL)
    GROUP BY ALL)
SELECT cluster_id, count(*) FILTER (fate = 'old') AS n_before,
       count(*) FILTER (fate = 'added') AS n_added,
       count(*) FILTER (fate = 'outlier') AS n_outliers, any_value(centroid) AS centroid
FROM everyone JOIN centroids USING (cluster_id) GROUP BY cluster_id"""

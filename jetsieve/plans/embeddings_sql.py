"""DuckDB reference queries for the embedding jobs expressible in SQL. Tests compare job output against them."""

_COMPONENTS_CTE = """
components AS (
    SELECT vec_id, label, unnest(range(64))::INT AS i, unnest(embedding)::DOUBLE AS x
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)"""

CENTERED_EMBEDDINGS_SQL = f"""
WITH {_COMPONENTS_CTE}
SELECT vec_id, list(gap ORDER BY i) AS centered, sum(gap * gap) AS squared_distance
FROM (SELECT *, x - avg(x) OVER (PARTITION BY i) AS gap FROM components) GROUP BY vec_id
"""

CENTROID_DISTANCES_SQL = f"""
WITH {_COMPONENTS_CTE},
centroids AS (SELECT label AS centroid_label, i, avg(x) AS mean FROM components WHERE label IS NOT NULL GROUP BY ALL),
distances AS (
    SELECT vec_id, centroid_label, sum(abs(x - mean)) AS distance FROM components JOIN centroids USING (i) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY distance, centroid_label) = 1 AS is_nearest FROM distances
"""

EMBEDDING_COVARIANCE_SQL = f"""
WITH {_COMPONENTS_CTE},
cells AS (SELECT (cell // 64)::INT AS i, (cell % 64)::INT AS j FROM range(4096) numbers(cell)),
products AS (SELECT a.i, b.i AS j, a.x, b.x AS y FROM components a JOIN components b USING (vec_id))
SELECT i, j, count(x) AS n, avg(x) AS mean_i, covar_samp(x, y) AS covariance
FROM cells LEFT JOIN products USING (i, j) GROUP BY ALL
"""

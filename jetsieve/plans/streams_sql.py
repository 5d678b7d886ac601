"""DuckDB reference queries over the input tables, used by the tests to verify the streaming jobs' final state."""

from jetsieve.plans.points_sql import POINTS_SQL
from jetsieve.plans.reviews_sql import AIRLINE_SCORECARD_SQL, CLEANING_CTES
from jetsieve.plans.score_log_sql import VALID_SCORES_CTE

AIRLINE_STANDINGS_SQL = f"""
SELECT airline, reviews, mean_rating, recommend_rate FROM ({AIRLINE_SCORECARD_SQL}) WHERE airline IS NOT NULL
"""

DAILY_RATINGS_SQL = f"""
WITH {CLEANING_CTES}
SELECT airline, scraped_at::DATE AS scraped_on, count(*) AS n_scraped, count(*) - count(rating) AS n_rejected,
    avg(rating) AS mean_rating
FROM (SELECT DISTINCT review_id, scraped_at, airline FROM raw_reviews)
LEFT JOIN (SELECT DISTINCT review_id, scraped_at, rating FROM clean) USING (review_id, scraped_at)
GROUP BY ALL
"""

ROLLING_METRICS_SQL = f"""
WITH {VALID_SCORES_CTE}
SELECT run_name, scored_at::DATE - days_back::INT AS window_start, count(*) AS n,
    avg((prediction = label)::INT) AS accuracy, avg(loss) AS log_loss
FROM (SELECT *, unnest(range(7)) AS days_back FROM scores) GROUP BY ALL
"""

CLUSTER_MOMENTS_SQL = f"""
WITH centres(cluster_no, cx, cy) AS (VALUES (0, 10, 10), (1, -10, -10), (2, 2, 2), (3, 3, 3), (4, -3, -3)),
assigned AS (
    SELECT x, y,
        (SELECT cluster_no FROM centres
            ORDER BY (x - cx) * (x - cx) + (y - cy) * (y - cy), cluster_no LIMIT 1) AS cluster_no
    FROM ({POINTS_SQL})
)
SELECT cluster_no, count(x) AS n, coalesce(avg(x), cx) AS mean_x, coalesce(avg(y), cy) AS mean_y,
    (mean_x - cx) ** 2 + (mean_y - cy) ** 2 AS drift,
    var_samp(x) AS var_x, var_samp(y) AS var_y, covar_samp(x, y) AS cov_xy
FROM centres LEFT JOIN assigned USING (cluster_no) GROUP BY cluster_no, cx, cy
"""

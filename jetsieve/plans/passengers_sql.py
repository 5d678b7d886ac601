"""DuckDB reference queries for the passenger jobs. Tests compare job output against them."""

PREPARED_PASSENGERS_SQL = """
WITH known AS (SELECT * REPLACE (CASE WHEN NOT isnan(age) THEN age END AS age) FROM passengers),
filled AS (SELECT * REPLACE (coalesce(age, median(age) OVER ()) AS age), age IS NULL AS age_was_missing FROM known)
SELECT passenger_id, pclass, sex, survived, age, age_was_missing, '(' || low || ', ' || (low + 10) || ']' AS age_bin,
    coalesce(age < 16, false)::INT AS child, coalesce(embarked, 'S') AS embarked_filled
FROM filled LEFT JOIN range(0, 90, 10) bins(low) ON age > low AND age <= low + 10
"""

SURVIVAL_COHORTS_SQL = f"""
WITH prepared AS ({PREPARED_PASSENGERS_SQL}),
layout(dimension, categories) AS (
    VALUES ('age_bin', ['(' || low || ', ' || (low + 10) || ']' FOR low IN range(0, 80, 10)]),
        ('sex', ['male', 'female']), ('pclass', ['1', '2', '3']), ('child', ['1', '0'])
),
listed AS (
    SELECT dimension, unnest(categories) AS category, generate_subscripts(categories, 1)::INT AS sort_pos FROM layout
),
members AS (
    SELECT passenger_id, survived, unnest(['age_bin', 'sex', 'pclass', 'child']) AS dimension,
        unnest([age_bin, sex, pclass::VARCHAR, child::VARCHAR]) AS category
    FROM prepared
)
SELECT dimension, category, sort_pos, count(passenger_id) AS total, count(*) FILTER (survived = 1) AS survivors
FROM listed LEFT JOIN members USING (dimension, category) GROUP BY ALL
"""

SURVIVAL_RATES_SQL = """
SELECT pclass, sex, count(*) AS n, avg(survived) AS survival_rate
FROM passengers WHERE pclass IS NOT NULL AND sex IS NOT NULL AND survived IS NOT NULL GROUP BY ALL
"""

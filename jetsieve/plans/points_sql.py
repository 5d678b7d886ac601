"""DuckDB reference queries for the point jobs expressible in SQL. Tests compare job output against them."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_COORDINATE_PATTERN = rf"[ \t\n\v\f\r]*{NUMBER_PATTERN}[ \t\n\v\f\r]*"

POINTS_SQL = f"""
SELECT line_no, TRY_CAST(split_part(line, ',', 1) AS DOUBLE) AS x, TRY_CAST(split_part(line, ',', 2) AS DOUBLE) AS y
FROM point_lines WHERE regexp_full_match(line, '{_COORDINATE_PATTERN},{_COORDINATE_PATTERN}') AND isfinite(x) AND isfinite(y)
"""

POINT_BOUNDS_SQL = f"""
WITH points AS ({POINTS_SQL})
SELECT 0 AS dim_no, count(*) AS n, min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS extent FROM points
UNION ALL SELECT 1, count(*), min(y), max(y), max(y) - min(y) FROM points
"""

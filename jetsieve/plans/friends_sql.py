"""DuckDB reference queries for the friend jobs. Tests compare job output against them."""

_ID_PATTERN = r"[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*"


def _parse_id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_ID_PATTERN}') THEN TRY_CAST({expr} AS BIGINT) END"


_GRAPH_CTES = rf"""
parsed AS (
    SELECT line_no, loaded_on, {_parse_id_sql("fields[1]")} AS user_id,
        [{_parse_id_sql("item")} FOR item IN string_split(fields[2], ',')
            IF regexp_matches(item, '[^ \t\n\v\f\r]')] AS friends
    FROM (SELECT *, string_split(line, chr(9)) AS fields FROM friend_lines)
    WHERE len(fields) > 1
),
lists AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND list_count(friends) = len(friends)),
edges AS (
    SELECT user_id, friend_id, min(loaded_on) AS loaded_on
    FROM (SELECT user_id, unnest(friends) AS friend_id, loaded_on FROM lists)
    WHERE user_id <> friend_id
    GROUP BY ALL
)"""


def _mutual_counts_sql(edges: str = "edges") -> str:
    return f"""(
    SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS mutual
    FROM {edges} a JOIN {edges} b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
    GROUP BY ALL)"""


def _exclude_existing_friends_sql(pairs: str, edges: str = "edges") -> str:
    return f"(SELECT * FROM {pairs} p ANTI JOIN {edges} e ON e.user_id = p.user_id AND e.friend_id = p.candidate_id)"


def _top_ten_sql(candidates: str, count_col: str = "mutual") -> str:
    return f"""(
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY {count_col} DESC, candidate_id)::INT AS rank_no,
        candidate_id, {count_col}
    FROM {candidates} QUALIFY rank_no <= 10)"""


_SUGGESTIONS_SUBQUERY = _top_ten_sql(
    _exclude_existing_friends_sql(_mutual_counts_sql())
)

FRIEND_LISTS_SQL = f"WITH {_GRAPH_CTES} SELECT line_no, user_id, friends FROM lists"

FRIEND_EDGES_SQL = f"""
WITH {_GRAPH_CTES}
SELECT e.user_id, e.friend_id, back.user_id IS NOT NULL AS is_returned
FROM edges e LEFT JOIN edges back ON back.user_id = e.friend_id AND back.friend_id = e.user_id
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH {_GRAPH_CTES},
listed AS (SELECT DISTINCT least(user_id, friend_id) AS low, greatest(user_id, friend_id) AS high FROM edges)
SELECT user_id, candidate_id AS other_id, mutual, low IS NOT NULL AS already_listed
FROM {_mutual_counts_sql()} LEFT JOIN listed ON low = user_id AND high = candidate_id
WHERE user_id < candidate_id
"""

SORTED_CANDIDATE_PAIRS_SQL = f"""
WITH {_GRAPH_CTES}
SELECT *, row_number() OVER (ORDER BY mutual DESC, user_id, candidate_id) AS sort_pos FROM {_exclude_existing_friends_sql(_mutual_counts_sql())}
"""

FRIEND_SUGGESTIONS_SQL = f"WITH {_GRAPH_CTES} SELECT * FROM {_SUGGESTIONS_SUBQUERY}"

CLOSEST_CONTACTS_SQL = (
    f"WITH {_GRAPH_CTES} SELECT * FROM {_top_ten_sql(_mutual_counts_sql())}"
)

TARGET_SUGGESTION_LINES_SQL = f"""
WITH {_GRAPH_CTES}
SELECT user_id, user_id || chr(9) || string_agg(candidate_id, ',' ORDER BY rank_no) AS line
FROM {_SUGGESTIONS_SUBQUERY}
WHERE user_id IN (924, 8941, 8942, 9019, 9020, 9021, 9022, 9990, 9992, 9993)
GROUP BY user_id
"""

TWO_HOP_SUGGESTIONS_SQL = f"""
WITH {_GRAPH_CTES},
reached AS (
    SELECT a.user_id, b.friend_id AS candidate_id, count(*) AS paths
    FROM edges a JOIN edges b ON a.friend_id = b.user_id AND a.user_id <> b.friend_id
    GROUP BY ALL
)
SELECT * FROM {_top_ten_sql(_exclude_existing_friends_sql("reached"), "paths")}
"""

ALL_USER_SUGGESTIONS_SQL = f"""
WITH {_GRAPH_CTES},
everyone AS (
    SELECT user_id FROM lists
    UNION SELECT unnest(friends) FROM lists
    UNION SELECT {_parse_id_sql("line")} FROM friend_lines WHERE NOT contains(line, chr(9))
),
degrees AS (SELECT user_id, count(*) AS n FROM edges GROUP BY ALL),
ranked AS (SELECT user_id, list(candidate_id ORDER BY rank_no) AS ids FROM {_SUGGESTIONS_SUBQUERY} GROUP BY ALL)
SELECT user_id, coalesce(n, 0) AS n_friends, coalesce(ids, []) AS candidates
FROM everyone LEFT JOIN degrees USING (user_id) LEFT JOIN ranked USING (user_id)
WHERE user_id IS NOT NULL
"""

REFRESHED_SUGGESTIONS_SQL = f"""
WITH {_GRAPH_CTES},
old_edges AS (SELECT * FROM edges WHERE loaded_on < (SELECT max(loaded_on) FROM friend_lines)),
earlier AS {_top_ten_sql(_exclude_existing_friends_sql(_mutual_counts_sql("old_edges"), "old_edges"))}
SELECT fresh.*, earlier.rank_no AS earlier_rank
FROM {_SUGGESTIONS_SUBQUERY} fresh LEFT JOIN earlier USING (user_id, candidate_id)
"""

SUGGESTION_BACKTEST_SQL = f"""
WITH {_GRAPH_CTES},
known AS (SELECT * FROM edges WHERE loaded_on = (SELECT min(loaded_on) FROM friend_lines)),
added AS (SELECT user_id, friend_id AS candidate_id, true AS hit FROM edges ANTI JOIN known USING (user_id, friend_id)),
judged AS (
    SELECT * FROM {_top_ten_sql(_exclude_existing_friends_sql(_mutual_counts_sql("known"), "known"))} LEFT JOIN added USING (user_id, candidate_id)
),
counts AS (
    SELECT k::INT AS top_k, count(rank_no) AS suggestions, count(hit) AS hits,
        count(DISTINCT user_id) FILTER (hit) AS users_hit, (SELECT count(*) FROM added) AS new_listings
    FROM range(1, 11) cutoffs(k) LEFT JOIN judged ON rank_no <= k
    GROUP BY k
)
SELECT *, hits / nullif(suggestions, 0) AS "precision", hits / nullif(new_listings, 0) AS recall FROM counts
"""

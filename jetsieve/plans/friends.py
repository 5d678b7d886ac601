"""Jobs for friend lists: graph construction and friend recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.core.ordering import add_row_numbers
from jetsieve.core.scratch import materialize, save_table, new_scratch_path
from jetsieve.operators import friends
from jetsieve.operators.suggestion_store import SuggestionStore
from jetsieve.sources.friend_lists import (
    format_id_list,
    parse_friend_lists,
    find_users_without_list,
)
from jetsieve.sources.tables import read_table
from jetsieve.sources.text_lines import export_lines, read_lines, write_lines
from jetsieve.sources.versions import new_version, publish_table

# Default user ids to write suggestions for when no targets are specified.
TARGET_USERS = (924, 8941, 8942, 9019, 9020, 9021, 9022, 9990, 9992, 9993)


def _load_friend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_lines", spread=True)


def _parse_edges(lines: DataFrame) -> DataFrame:
    return friends.edges_from_lists(parse_friend_lists(lines).rows)


def _materialize_edges(friend_lists: DataFrame) -> DataFrame:
    return materialize(friends.edges_from_lists(friend_lists), "edges")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialize_edges(
        parse_friend_lists(_load_friend_lines(spark, data_dir)).rows
    )


def _read_valid_lists(spark: SparkSession, input_path: str, folder: str) -> DataFrame:
    return parse_friend_lists(read_lines(spark, input_path)).quarantine(folder)


def _write_suggestion_lines(
    suggestion_lists: DataFrame, candidates_col: str, folder: str
) -> str:
    path = f"{folder}/suggestion_lines"
    write_lines(
        suggestion_lists.select(
            format_id_list(F.col("user_id"), F.col(candidates_col)).alias("line")
        ),
        path,
    )
    return path


def read_friend_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse friend list lines into typed lists, and quarantine invalid lines with their line numbers."""
    with new_version(spark, output_dir) as folder:
        friend_lists = parse_friend_lists(
            _load_friend_lines(spark, data_dir)
        ).quarantine(folder)
    return friend_lists.select("line_no", "user_id", "friends")


def friend_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one directed edge per user and friend, flagging reciprocal edges."""
    return publish_table(
        friends.mark_reciprocal_edges(
            _parse_edges(_load_friend_lines(spark, data_dir))
        ),
        output_dir,
        "edges",
    )


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutual friends for every pair of users with at least one."""
    already_listed = F.col("lists_other") | F.col("listed_by_other")
    counts = friends.count_mutual_friends(_edges(spark, data_dir))
    return counts.select(
        "user_id", "other_id", "mutual", already_listed.alias("already_listed")
    )


def sort_candidate_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Globally sort candidate pairs by descending mutual friend count, and write them with row numbers."""
    candidates = friends.generate_candidates(_edges(spark, data_dir))
    sort_keys = [F.desc("mutual"), "user_id", "candidate_id"]
    with new_version(spark, output_dir) as folder:
        return add_row_numbers(
            candidates, sort_keys, "sort_pos", f"{folder}/candidates"
        )


def recommend_from_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    k: int = friends.SUGGESTIONS_PER_USER,
) -> DataFrame:
    """Suggest ``k`` new friends per user from friend list files.

    Writes the suggestions as both a table and text lines, and quarantines invalid input lines.
    """
    with new_version(spark, output_dir) as folder:
        edges = _materialize_edges(_read_valid_lists(spark, input_path, folder))
        suggestions = save_table(
            friends.suggest_by_mutual_friends(edges, k), f"{folder}/suggestions"
        )
        _write_suggestion_lines(
            friends.collect_suggestions(suggestions), "ranked.candidate_id", folder
        )
    return suggestions


def recommend_friends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest the top ten candidates per user by mutual friend count, excluding existing friends."""
    return recommend_from_files(
        spark, export_lines(_load_friend_lines(spark, data_dir)), output_dir
    )


def recommend_for_targets_from_files(
    spark: SparkSession,
    input_path: str,
    targets: Sequence[int],
    output_dir: str | None = None,
) -> DataFrame:
    """Write suggestion lines for ``targets`` from friend list files, and return the written lines."""
    target_users = create_local_df(
        spark, [(user,) for user in set(targets)], "user_id bigint"
    )
    with new_version(spark, output_dir) as folder:
        edges = _materialize_edges(
            friends.filter_lists_for_users(
                _read_valid_lists(spark, input_path, folder), targets
            )
        )
        suggestions = friends.suggest_by_mutual_friends(edges, users=target_users)
        path = _write_suggestion_lines(
            friends.collect_suggestions(suggestions), "ranked.candidate_id", folder
        )
    user_id = F.substring_index("line", "\t", 1).cast("bigint")
    return read_lines(spark, path).select(user_id.alias("user_id"), "line")


def recommend_for_target_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[int] = TARGET_USERS,
) -> DataFrame:
    """Write the suggestions file for the target users, exploding only the friend lists they appear in."""
    return recommend_for_targets_from_files(
        spark, export_lines(_load_friend_lines(spark, data_dir)), targets, output_dir
    )


def recommend_two_hop_from_files(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write friend-of-friend suggestions from friend list files, and quarantine invalid input lines."""
    with new_version(spark, output_dir) as folder:
        edges = _materialize_edges(_read_valid_lists(spark, input_path, folder))
        return save_table(friends.suggest_by_two_hops(edges), f"{folder}/suggestions")


def recommend_two_hop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest the top ten candidates per user by number of two-hop paths."""
    return recommend_two_hop_from_files(
        spark, export_lines(_load_friend_lines(spark, data_dir)), output_dir
    )


def recommend_with_isolated_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a suggestion line for every known user, with an empty list for users without candidates."""
    lines = _load_friend_lines(spark, data_dir)
    edges = _edges(spark, data_dir)
    source_users = (
        parse_friend_lists(lines)
        .rows.select("user_id")
        .union(find_users_without_list(lines))
    )
    all_users = friends.count_friends(edges, source_users).join(
        friends.collect_suggestions(friends.suggest_by_mutual_friends(edges)),
        "user_id",
        "left",
    )
    candidates = F.coalesce("ranked.candidate_id", F.array()).alias("candidates")
    with new_version(spark, output_dir) as folder:
        suggestion_lists = save_table(
            all_users.select("user_id", "n_friends", candidates),
            f"{folder}/suggestions",
        )
        _write_suggestion_lines(suggestion_lists, "candidates", folder)
    return suggestion_lists


def closest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten contacts per user by mutual friend count, including existing friends."""
    return friends.suggest_by_mutual_friends(
        _edges(spark, data_dir), exclude_friends=False
    )


def refresh_from_files(
    spark: SparkSession, input_path: str, output_dir: str, delivery: str
) -> DataFrame:
    """Merge a batch of friend list files, uniquely named by ``delivery``, into the store in ``output_dir``."""
    store = SuggestionStore(spark, output_dir)
    with new_version(spark, f"{output_dir}/deliveries") as folder:
        store.merge(
            friends.edges_from_lists(_read_valid_lists(spark, input_path, folder)),
            delivery,
        )
    return store.read(delivery)


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest batch of friend lists into the stored suggestions and report rank changes.

    Earlier batches missing from the store in ``output_dir`` are backfilled first.
    """
    lines = _load_friend_lines(spark, data_dir)
    latest_date = lines.agg(F.max("loaded_on")).first()[0]
    store = SuggestionStore(
        spark, output_dir or new_scratch_path(spark, "suggestion-store")
    )
    store.merge(
        _parse_edges(lines.where(F.col("loaded_on") < F.lit(latest_date))),
        f"before {latest_date}",
    )
    store.merge(
        _parse_edges(lines.where(F.col("loaded_on") == F.lit(latest_date))),
        str(latest_date),
    )
    return store.read(str(latest_date))


def backtest_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well suggestions from the first batch predict the edges added in later batches.

    A suggestion is a hit if the user later lists the candidate. Reports precision and recall at each cut-off k.
    """
    lines = _load_friend_lines(spark, data_dir)
    is_first_batch = F.col("loaded_on") == F.lit(
        lines.agg(F.min("loaded_on")).first()[0]
    )
    known_edges = materialize(_parse_edges(lines.where(is_first_batch)), "edges")
    new_edges = materialize(
        _parse_edges(lines.where(~is_first_batch)).join(
            known_edges, known_edges.columns, "left_anti"
        ),
        "new-edges",
    )
    return friends.evaluate_suggestions(
        friends.suggest_by_mutual_friends(known_edges), new_edges
    )


def approx_recommend_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the exact suggestions by skipping pair generation for the longest lists (1,000+ members)."""
    return friends.suggest_approximately(_edges(spark, data_dir))


def approx_candidate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users are within two hops of each user, to size the candidate pool."""
    return friends.estimate_reach(_edges(spark, data_dir))

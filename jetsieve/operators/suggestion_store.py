"""Persisted friend suggestions, updated incrementally as batches of new edges arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.joins import LookupTable
from jetsieve.core.scratch import materialize
from jetsieve.operators.friends import suggest_by_mutual_friends, collect_suggestions
from jetsieve.sources.stored_tables import AppendOnlyTable, UpsertTable

_EDGES_SCHEMA = "user_id bigint, friend_id bigint"
_SUGGESTIONS_SCHEMA = (
    "user_id bigint, ranked array<struct<rank_no:int,candidate_id:bigint,mutual:bigint>>, "
    "earlier array<bigint>, changed_by string"
)


class SuggestionStore:
    """The accumulated friend graph and each user's suggestions, stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.edges = AppendOnlyTable(spark, f"{root}/edges", _EDGES_SCHEMA)
        self.suggestions = UpsertTable(
            spark, f"{root}/suggestions", _SUGGESTIONS_SCHEMA, ["user_id"]
        )

    def merge(self, batch_edges: DataFrame, batch_id: str) -> None:
        """Merge a batch of edges, re-ranking only affected users and writing only the suggestion lists that change.

        The stored graph is scanned but not shuffled, as long as the users in the batch's neighbourhood can be
        broadcast. Edges are committed last and count as new until then, so a retry after a failure repeats the
        comparison and completes the merge. Once they are committed, replaying the batch is a no-op.
        """
        existing = self.edges.read()
        added = materialize(batch_edges, "delivered-edges")
        is_initial_load = not self.edges.exists()
        if not is_initial_load:
            added = materialize(
                added.join(
                    _filter_edges_by_user(added, existing), added.columns, "left_anti"
                ),
                "added-edges",
            )
        if added.isEmpty():
            return
        if is_initial_load:
            ranked = collect_suggestions(suggest_by_mutual_friends(added))
        else:
            ranked = _rank_affected_users(existing.unionByName(added), added)
        changed = self.suggestions.with_stored(
            materialize(ranked, "ranked"), ["ranked"]
        ).where(F.col("ranked") != F.coalesce("stored.ranked", F.array()))
        self.suggestions.upsert(
            changed.withColumns(
                {
                    "earlier": F.col("stored.ranked.candidate_id"),
                    "changed_by": F.lit(batch_id),
                }
            )
        )
        self.edges.append(added)

    def read(self, last_batch_id: str) -> DataFrame:
        """Return the suggestions with ``earlier_rank``, the pair's rank before the last batch (null if it had none)."""
        was_changed = F.col("changed_by") == last_batch_id
        earlier_rank = F.nullif(
            F.array_position("earlier", F.col("candidate_id")), F.lit(0)
        ).cast("int")
        return (
            self.suggestions.read()
            .select("user_id", F.inline("ranked"), "earlier", "changed_by")
            .withColumn(
                "earlier_rank",
                F.when(was_changed, earlier_rank).otherwise(F.col("rank_no")),
            )
            .drop("earlier", "changed_by")
        )


def _filter_edges_by_user(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges whose ``user_id`` appears in ``users``."""
    return LookupTable(users.select("user_id").distinct(), "user_id").join(
        edges, "inner"
    )


def _rank_affected_users(edges: DataFrame, added: DataFrame) -> DataFrame:
    """Recompute the suggestion lists, possibly empty, for users with added edges and for all of their friends."""
    endpoints = _filter_edges_by_user(added, edges).select(
        F.explode(F.array("user_id", "friend_id")).alias("friend_id")
    )
    affected = LookupTable(endpoints.distinct(), "friend_id")
    users = affected.table.toDF("user_id")
    in_neighbours = affected.join(edges, "inner").select("user_id")
    subgraph = materialize(
        _filter_edges_by_user(users.union(in_neighbours), edges), "nearby-edges"
    )
    ranked = collect_suggestions(suggest_by_mutual_friends(subgraph, users=users))
    return users.join(ranked, "user_id", "left").withColumn(
        "ranked", F.coalesce("ranked", F.array())
    )

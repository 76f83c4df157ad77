"""Spreading human genres from labelled keywords to unlabelled ones through users.

The graph is bipartite: a keyword is linked to every user who searched it.  In
each round every user votes once, for the genre most common among the already
labelled keywords they searched (ties to the first genre by code point); every
unlabelled keyword searched by voting users takes the genre with most votes
(same tie rule).  Labels never change once given, so the labelled set only
grows and the loop stops at the first round that labels nothing new.

No keyword pairs are formed: each round is two grouped aggregations and two
equi-joins over the (keyword, user) edges, and one vote per user keeps a very
active account from outweighing everyone else.  Each round's labels are
checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.session import cut_lineage


def _first_by_count(df: DataFrame, key: str, count_col: str, value_col: str) -> DataFrame:
    best = df.groupBy(key).agg(
        F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(value_col).alias("v"), F.col(count_col).alias("n"))).alias("b")
    )
    return best.select(key, F.col("b.v").alias(value_col), F.col("b.n").alias(count_col))


def propagate_genres(search: DataFrame, consensus: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(keyword, genre, source, hop, votes)`` for labelled and reached keywords.

    ``source`` is ``label`` for human consensus (hop 0) or ``propagated``;
    ``max_rounds`` only bounds the loop when given; by default it runs until no
    keyword is added.
    """
    edges = cut_lineage(
        search.where(F.col("keyword").isNotNull() & F.col("user_id").isNotNull())
        .select("keyword", "user_id")
        .distinct()
    )
    labelled = cut_lineage(
        consensus.where(F.col("genre").isNotNull()).select(
            "keyword", "genre", F.lit("label").alias("source"), F.lit(0).alias("hop"),
            F.lit(None).cast("bigint").alias("votes"),
        )
    )
    hop = 0
    while max_rounds is None or hop < max_rounds:
        hop += 1
        per_user = (
            edges.join(labelled.select("keyword", "genre"), "keyword")
            .groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        user_vote = _first_by_count(per_user, "user_id", "n", "genre").select("user_id", "genre")
        open_edges = edges.join(labelled.select("keyword"), "keyword", "left_anti")
        tallies = (
            open_edges.join(user_vote, "user_id")
            .groupBy("keyword", "genre")
            .agg(F.count(F.lit(1)).alias("votes"))
        )
        reached = _first_by_count(tallies, "keyword", "votes", "genre")
        fresh = cut_lineage(reached.select(
            "keyword", "genre", F.lit("propagated").alias("source"), F.lit(hop).alias("hop"), "votes"
        ))
        if fresh.limit(1).count() == 0:
            break
        labelled = cut_lineage(labelled.unionByName(fresh))
    return labelled

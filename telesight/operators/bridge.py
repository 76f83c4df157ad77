"""Linking contracts (viewing) to search accounts, and the unified customer view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesight import vocab
from telesight.operators.graph import connected_components
from telesight.operators.search import top_from_counts, with_period
from telesight.operators.viewing import daily_totals, profile_from_daily, records_in_range
from telesight.session import cut_lineage

LINK_COLUMNS = ("contract", "user_id", "link_id", "linked_at")


def open_links(links: DataFrame) -> DataFrame:
    """Links still in force (no ``unlinked_at``)."""
    return links.where(F.col("unlinked_at").isNull())


def current_links(open_rows: DataFrame) -> DataFrame:
    """Per contract, the open link with the latest ``linked_at`` (ties to the larger link id)."""
    best = open_rows.groupBy("contract").agg(
        F.max(F.struct("linked_at", "link_id", "user_id")).alias("b")
    )
    return best.select(
        "contract",
        F.col("b.user_id").alias("user_id"),
        F.col("b.link_id").alias("link_id"),
        F.col("b.linked_at").alias("linked_at"),
    )


def contract_link_current(links: DataFrame) -> DataFrame:
    """Current contract-to-account bridge from the whole link history."""
    return current_links(open_links(links))


def link_states(batch: DataFrame) -> DataFrame:
    """The latest state of each link in a batch of link rows, one row per ``link_id``.

    A closed row wins over open ones of the same link, also where the batch holds both.
    """
    state = F.struct(F.col("unlinked_at").isNotNull().alias("closed"), "linked_at", "contract", "user_id", "unlinked_at")
    return batch.groupBy("link_id").agg(F.max(state).alias("s")).select(
        "link_id", "s.contract", "s.user_id", "s.linked_at", "s.unlinked_at"
    )


def unified_profile(profile: DataFrame, bridge: DataFrame, shift: DataFrame, s1: str = "t6", s2: str = "t7") -> DataFrame:
    """One row per non-null contract of the viewing profile with its search interest.

    The bridge is unique per contract and the shift unique per user, so both left
    joins keep exactly one row per contract.  Users are looked up for linked contracts
    only: contracts without an account never meet on a null user.
    """
    viewers = profile.where(F.col("contract").isNotNull()).select("contract", "active", "most_watch", "taste")
    links = bridge.where(F.col("user_id").isNotNull()).select("contract", "user_id")
    trends = shift.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col(f"category_{s1}").alias("category_t6"),
        F.col(f"category_{s2}").alias("category_t7"),
        "trending_type",
    )
    return viewers.join(links.join(trends, "user_id", "left"), "contract", "left").select(
        "contract", "active", "most_watch", "taste", "user_id", "category_t6", "category_t7", "trending_type"
    )


def bridge_coverage(profile: DataFrame, bridge: DataFrame, search: DataFrame, shift: DataFrame) -> DataFrame:
    """How many profiled contracts are linked, have searches, and have an interest shift.

    Each join is unique on its key (bridge per contract, searchers and shift per
    user), so one pass of left joins and a single aggregate gives all counts.  Users are
    looked up for linked contracts only.
    """
    contracts = profile.where(F.col("contract").isNotNull()).select("contract")
    links = bridge.where(F.col("user_id").isNotNull()).select("contract", "user_id")
    searchers = search.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("searched", F.lit(True))
    returning = shift.select("user_id").distinct().withColumn("returned", F.lit(True))
    accounts = links.join(searchers, "user_id", "left").join(returning, "user_id", "left")
    flags = contracts.join(accounts, "contract", "left")
    return flags.agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count("user_id").alias("linked"),
        F.count_if(F.col("searched")).alias("searching"),
        F.count_if(F.col("returned")).alias("returning"),
    )


def change_rate_by_activity(unified: DataFrame) -> DataFrame:
    """Share of changed interest among linked customers, per viewing activity level."""
    rows = unified.where(F.col("trending_type").isNotNull())
    counts = rows.groupBy("active").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("trending_type") == "Changed").alias("changed"),
    )
    return counts.select(
        "active", "contracts", "changed", (F.lit(100.0) * F.col("changed") / F.col("contracts")).alias("changed_pct")
    )


def watch_vs_search_genre(unified: DataFrame) -> DataFrame:
    """Customers per (favourite viewing category, latest-month search genre) pair."""
    rows = unified.where(F.col("trending_type").isNotNull())
    counts = rows.groupBy("most_watch", F.col("category_t7").alias("search_genre")).agg(
        F.count(F.lit(1)).alias("contracts")
    )
    total = F.sum("contracts").over(Window.partitionBy())
    return counts.select(
        "most_watch", "search_genre", "contracts", (F.lit(100.0) * F.col("contracts") / total).alias("share_pct")
    )


def link_periods(links: DataFrame) -> DataFrame:
    """Per account, the times during which each contract was linked to it, as an array of
    ``contract, from, to`` in which the periods of one contract never overlap.

    ``to`` is null while a link lasts.  Links without an account or that end before they
    begin hold at no time.
    """
    whole = links.where(
        F.col("user_id").isNotNull() & F.col("contract").isNotNull() & (F.col("unlinked_at").isNull() | (F.col("unlinked_at") > F.col("linked_at")))
    ).select("user_id", "contract", F.col("linked_at").alias("from"), F.col("unlinked_at").alias("to"))
    # A link that starts while an earlier one lasts continues it.
    order = Window.partitionBy("user_id", "contract").orderBy("from", F.col("to").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    lasts = F.coalesce(F.bool_or(F.col("to").isNull()).over(earlier) | (F.max("to").over(earlier) >= F.col("from")), F.lit(False))
    runs = whole.withColumn("starts", (~lasts).cast("int")).withColumn("run", F.sum("starts").over(order))
    merged = runs.groupBy("user_id", "contract", "run").agg(
        F.min("from").alias("from"), F.when(~F.bool_or(F.col("to").isNull()), F.max("to")).alias("to")
    )
    return merged.groupBy("user_id").agg(F.collect_list(F.struct("contract", "from", "to")).alias("links"))


def contract_search_profile(search: DataFrame, links: DataFrame) -> DataFrame:
    """Per month and contract: searches, accounts and top keyword of the accounts linked to it
    when each search was made; searches without a contract go to the null contract.

    Every search meets at most one row, the links of its account, so a search counts once for
    each contract.  Searches are then counted per account and keyword before anything is
    grouped by contract, which spreads the null contract over all tasks.
    """
    at = F.col("event_time")
    holds = F.filter("links", lambda x: (x["from"] <= at) & (x["to"].isNull() | (x["to"] > at)))
    tagged = with_period(search).join(link_periods(links), "user_id", "left")
    counts = tagged.select(
        "period", "user_id", "keyword", F.explode_outer(F.transform(holds, lambda x: x["contract"])).alias("contract")
    ).groupBy("period", "contract", "user_id", "keyword").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts, "contract-searches")
    per_keyword = counts.groupBy("period", F.col("contract").alias("user_id"), "keyword").agg(F.sum("n").alias("searches"))
    top = top_from_counts(per_keyword).select("period", F.col("user_id").alias("contract"), "most_search")
    totals = counts.groupBy("period", "contract", "user_id").agg(F.sum("n").alias("n")).groupBy("period", "contract").agg(
        F.sum("n").cast("bigint").alias("searches"), F.count("user_id").alias("accounts")
    )
    same = (totals["period"] == top["period"]) & totals["contract"].eqNullSafe(top["contract"])
    return totals.join(top, same).select(totals["period"], totals["contract"], "searches", "accounts", "most_search")


def households(links: DataFrame) -> DataFrame:
    """``kind, key, household`` for every contract (kind ``c``) and account (``u``) of the link
    history: those joined by any chain of links, ended ones too, are one household, named by
    its first contract."""
    contract, account = F.concat(F.lit("c"), "contract"), F.concat(F.lit("u"), "user_id")
    ties = links.where(F.col("contract").isNotNull()).select(contract.alias("src"), account.alias("dst")).distinct()
    ties = cut_lineage(ties, "ties")
    vertices = ties.select(F.col("src").alias("id")).unionByName(ties.where("dst is not null").select(F.col("dst").alias("id")))
    # Contracts come before accounts, so the smallest member is the first contract.
    parts = connected_components(vertices, ties.where("dst is not null"))
    rest = F.expr("substring(vertex, 2)")
    return parts.select(F.substring("vertex", 1, 1).alias("kind"), rest.alias("key"), F.expr("substring(component, 2)").alias("household"))


def household_profile(
    viewing: DataFrame, search: DataFrame, links: DataFrame,
    start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END,
) -> DataFrame:
    """One row per household: its contracts and accounts, what it watches in the day range and
    what it searches for.

    The records of all its contracts count as those of one contract; a contract without links
    is a household of its own.  Both logs are reduced to days per contract and keywords per
    account before they meet the households.
    """
    members = cut_lineage(households(links), "households")
    contracts = members.where("kind = 'c'").select(F.col("key").alias("contract"), "household")
    accounts = members.where("kind = 'u'").select(F.col("key").alias("user_id"), "household")

    daily = daily_totals(records_in_range(viewing, start, end), day_col="day").where("contract is not null")
    daily = cut_lineage(daily.join(contracts, "contract", "left").withColumn("household", F.coalesce("household", "contract")), "household-days")
    days = daily.groupBy(F.col("household").alias("contract"), "day").agg(*[F.sum(c).alias(c) for c in vocab.ALL_CATEGORIES])
    watched = profile_from_daily(days).select(F.col("contract").alias("household"), "active", "most_watch", "taste")
    size = contracts.unionByName(daily.select("contract", "household")).distinct().groupBy("household").agg(F.count(F.lit(1)).alias("contracts"))

    counts = search.where("user_id is not null").groupBy("user_id", "keyword").agg(F.count(F.lit(1)).alias("n")).join(accounts, "user_id")
    counts = counts.groupBy("household", "keyword").agg(F.sum("n").alias("searches"))
    counts = cut_lineage(counts.select(F.lit("all").alias("period"), F.col("household").alias("user_id"), "keyword", "searches"), "household-searches")
    top = top_from_counts(counts).select(F.col("user_id").alias("household"), "most_search")
    searched = counts.groupBy(F.col("user_id").alias("household")).agg(F.sum("searches").alias("searches"))

    linked = accounts.groupBy("household").agg(F.count(F.lit(1)).alias("accounts"))
    whole = size.join(linked, "household", "left").join(watched, "household", "left").join(searched, "household", "left").join(top, "household", "left")
    return whole.select(
        "household", "contracts", F.coalesce("accounts", F.lit(0)).alias("accounts"), "active", "most_watch", "taste",
        F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches"), "most_search",
    )

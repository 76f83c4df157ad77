"""Named jobs over a data root.

Every function takes ``(spark, root)``, reads the tables ``<root>/<name>.parquet``
it needs and returns a lazy DataFrame.  Jobs over a day range take ``start`` and ``end``
(``yyyyMMdd``), jobs that compare two months take ``periods``, top lists take ``k``.
Defaults follow the service: 2022-04-01 to 2022-04-30, months 202206 and 202207.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from telesight.operators import bridge as B
from telesight.operators import genres as G
from telesight.operators import keywords as K
from telesight.operators import learning as ML
from telesight.operators import live as L
from telesight.operators import propagation as PG
from telesight.operators import quality as QL
from telesight.operators import recommendations as RC
from telesight.operators import replies as R
from telesight.operators import search as S
from telesight.operators import sessions as SS
from telesight.operators import trends as T
from telesight.operators import viewing as V
from telesight.operators import viewing_reports as VR
from telesight.plans import catalog
from telesight.plans.incremental import IncrementalProfile
from telesight import vocab
from telesight.session import cut_lineage, scratch_path
from telesight.sources.search import in_periods
from telesight.sources.tables import TOP_KEYWORD_SCHEMA, read_period_csv
from telesight.streaming import jobs as ST


# ---------------------------------------------------------------- viewing


def viewing_profile(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Per contract: time per category, activity level, favourite and taste (default range April)."""
    return V.viewing_profile(catalog.viewing_log(spark, root), start, end)


def monthly_viewing_profile(spark: SparkSession, root: str) -> DataFrame:
    """The viewing profile of every month present in the viewing log."""
    return V.monthly_viewing_profile(catalog.viewing_log(spark, root))


def monthly_activity_shift(spark: SparkSession, root: str) -> DataFrame:
    """Activity level and favourite category of each contract across consecutive months."""
    return VR.monthly_activity_shift(monthly_viewing_profile(spark, root))


def active_days(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Distinct active days per contract over the default range."""
    return V.active_days(catalog.viewing_log(spark, root), start, end)


def active_days_histogram(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Contracts per number of active days around the activity threshold."""
    return V.active_days_histogram(catalog.viewing_log(spark, root), start, end)


def duration_by_category(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Viewing time and records per contract and category, long form."""
    return V.duration_by_category(catalog.viewing_log(spark, root), start, end)


def daily_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records, contracts and viewing time per file day and category."""
    return V.daily_category_totals(catalog.viewing_log(spark, root))


def daily_active_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct contracts and records per file day."""
    return V.daily_active_contracts(catalog.viewing_log(spark, root))


def unknown_app_codes(spark: SparkSession, root: str) -> DataFrame:
    """Service codes outside the category vocabulary, with their volume."""
    return V.unknown_app_codes(catalog.viewing_log(spark, root))


def category_share_per_contract(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's viewing time as shares of the five categories."""
    return V.category_share_per_contract(viewing_profile(spark, root))


def viewing_lapses(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """How long each contract has been silent at the end of the range, and its longest earlier pause."""
    return V.viewing_lapses(catalog.viewing_log(spark, root), start, end)


def category_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Viewing time and contracts per category and day, with their trailing 7-day averages."""
    return V.category_daily_trend(catalog.viewing_log(spark, root))


def contract_count(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Contracts in the viewing profile, and whether the null-contract row exists."""
    return VR.contract_count(viewing_profile(spark, root, start, end))


def activity_share(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Contracts and percentage per activity level (High, Low)."""
    return VR.activity_share(viewing_profile(spark, root, start, end))


def category_consumption(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Total viewing time per content category over all contracts, ranked."""
    return VR.category_consumption(viewing_profile(spark, root, start, end))


def favourite_distribution(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Contracts per favourite category, with their share."""
    return VR.favourite_distribution(viewing_profile(spark, root, start, end))


def taste_distribution(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """Contracts per taste string, with the number of categories it names."""
    return VR.taste_distribution(viewing_profile(spark, root, start, end))


# ---------------------------------------------------------------- search


def keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Searches per month, user and raw keyword."""
    return S.keyword_counts(catalog.search_log(spark, root))


def monthly_top_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most searched keyword per month."""
    return S.monthly_top_keyword(catalog.search_log(spark, root))


def top_keywords_per_user(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each user's ``k`` most searched keywords per month."""
    return S.top_keywords_per_user(catalog.search_log(spark, root), k=k)


def user_keyword_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Per month and user: searches, distinct keywords and the top keyword's share."""
    return S.user_keyword_diversity(catalog.search_log(spark, root))


def monthly_keyword_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per month and keyword: searches, distinct users and competition rank."""
    return S.monthly_keyword_popularity(catalog.search_log(spark, root))


def trending_keywords(
    spark: SparkSession, root: str, periods: tuple[str, str] = vocab.DEFAULT_PERIODS, k: int = 20
) -> DataFrame:
    """The ``k`` keywords whose searches grew most from the first month to the second."""
    return S.trending_keywords(_two_month_search(spark, root, periods), periods, k)


def keyword_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last file day of each keyword, with its days and searches."""
    return S.keyword_first_seen(catalog.search_log(spark, root))


def search_platform_mix(spark: SparkSession, root: str) -> DataFrame:
    """Searches, users and null-keyword searches per month and platform."""
    return S.search_platform_mix(catalog.search_log(spark, root))


def search_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Searches and users per month and hour of the client time."""
    return S.search_hourly_profile(catalog.search_log(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Searching users per month, new ones, and those returning the next month."""
    return S.user_retention(catalog.search_log(spark, root))


def search_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's search sessions (30-minute gap), with searches and distinct keywords."""
    return SS.search_sessions(catalog.search_log(spark, root))


def distinct_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Distinct top keywords over all months, to classify once."""
    return S.distinct_top_keywords(monthly_top_keyword(spark, root))


def keyword_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Per month: users with a top keyword, distinct and null top keywords."""
    return S.keyword_cardinality(monthly_top_keyword(spark, root))


def genre_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of searches per rule genre and month."""
    return S.genre_monthly_share(catalog.search_log(spark, root))


def title_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` titles that each user has not searched yet but is most likely to want.

    The model and its result on hidden titles are stored under the checkpoint root.
    """
    counts = cut_lineage(RC.user_titles(catalog.search_log(spark, root)), "user-titles")
    path = scratch_path(spark, "title_model")
    model = RC.fit_titles(counts)
    model.save(path)
    RC.evaluate_titles(counts, k).write.json(f"{path}/evaluation")
    return RC.recommend_titles(model, counts, k)


def titles_searched_together(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Pairs of titles that the same users search, with how much more often than by chance."""
    return RC.titles_searched_together(catalog.search_log(spark, root), min_share)


# ---------------------------------------------------------------- genres


def classify_keywords_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule genre of every distinct search keyword."""
    return G.classify_keywords_by_rules(catalog.search_log(spark, root))


def genre_enrichment_rules(spark: SparkSession, root: str) -> DataFrame:
    """Monthly top keywords with their rule genre."""
    return G.enrich_with_rules(monthly_top_keyword(spark, root))


def interest_shift_rules(spark: SparkSession, root: str) -> DataFrame:
    """Interest shift 202206 to 202207 on rule genres."""
    return T.interest_shift(G.enrich_with_rules(S.monthly_top_keyword(_two_month_search(spark, root))))


def parse_model_reply(spark: SparkSession, root: str) -> DataFrame:
    """Genre and status of every keyword position of every recorded model call."""
    return R.parse_model_reply(catalog.model_replies(spark, root))


def model_reply_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per model call: usable or not, and answers ok, missing or invalid."""
    return R.model_reply_audit(catalog.model_replies(spark, root))


def retry_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Calls and keywords per attempt number and call status."""
    return R.retry_effectiveness(catalog.model_replies(spark, root))


def keyword_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """One genre per keyword from every recorded model call."""
    return R.keyword_dictionary(catalog.model_replies(spark, root)).select(*R.DICTIONARY_COLUMNS)


def genre_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly top keywords with their genre from the keyword dictionary."""
    return G.enrich_with_dictionary(monthly_top_keyword(spark, root), keyword_dictionary(spark, root))


def keywords_to_classify(spark: SparkSession, root: str) -> DataFrame:
    """Top keywords still needing a model call, with how many users have them."""
    return G.keywords_to_classify(monthly_top_keyword(spark, root), keyword_dictionary(spark, root))


def dictionary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month: users whose top keyword has an ok dictionary genre, another entry, or none."""
    return G.dictionary_coverage(monthly_top_keyword(spark, root), keyword_dictionary(spark, root))


def label_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Majority valid human genre per labelled keyword and the annotators' agreement."""
    return G.label_consensus(catalog.keyword_labels(spark, root))


def model_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of ok dictionary genres with the human consensus, per genre."""
    return G.model_label_agreement(keyword_dictionary(spark, root), label_consensus(spark, root))


def rules_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the rule genres with the human consensus, per genre."""
    return G.rules_label_agreement(label_consensus(spark, root))


# ---------------------------------------------------------------- trends


def _two_month_search(
    spark: SparkSession, root: str, periods: tuple[str, str] = vocab.DEFAULT_PERIODS
) -> DataFrame:
    return in_periods(catalog.search_log(spark, root), periods)


def interest_shift(
    spark: SparkSession, root: str, periods: tuple[str, str] = vocab.DEFAULT_PERIODS
) -> DataFrame:
    """Genre change of each returning user's top keyword between two months."""
    top = S.monthly_top_keyword(_two_month_search(spark, root, periods))
    return T.interest_shift(G.enrich_with_dictionary(top, keyword_dictionary(spark, root)), periods)


def interest_shift_consecutive(spark: SparkSession, root: str) -> DataFrame:
    """Interest shift for every pair of adjacent months present."""
    return T.interest_shift_consecutive(genre_enrichment(spark, root))


def change_rate(
    spark: SparkSession, root: str, periods: tuple[str, str] = vocab.DEFAULT_PERIODS
) -> DataFrame:
    """Returning users, how many changed genre, and the percentage."""
    return T.change_rate(interest_shift(spark, root, periods))


def top_transitions(
    spark: SparkSession, root: str, periods: tuple[str, str] = vocab.DEFAULT_PERIODS, k: int = 10
) -> DataFrame:
    """The ``k`` most frequent directed genre changes."""
    return T.top_transitions(interest_shift(spark, root, periods), k=k)


def genre_transition_matrix(
    spark: SparkSession, root: str, periods: tuple[str, str] = vocab.DEFAULT_PERIODS
) -> DataFrame:
    """Users per (old genre, new genre) pair among returning users."""
    return T.genre_transition_matrix(interest_shift(spark, root, periods))


def genre_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Genres ranked per month by users whose top keyword has them."""
    return T.genre_ranking(genre_enrichment(spark, root))


def genre_shift_by_platform(
    spark: SparkSession, root: str, periods: tuple[str, str] = vocab.DEFAULT_PERIODS
) -> DataFrame:
    """Share of changed interest by the platform each user searched on most in the second month."""
    return T.genre_shift_by_platform(interest_shift(spark, root, periods), catalog.search_log(spark, root), periods[1])


def genre_paths(spark: SparkSession, root: str, step: str = "week", min_share: str = "0.01") -> DataFrame:
    """Sequences of genres that many users' interest passes through over weeks or months."""
    histories = T.genre_histories(catalog.search_log(spark, root), keyword_dictionary(spark, root), step)
    return T.genre_paths(histories, min_share)


# ---------------------------------------------------------------- customers


def contract_link_current(spark: SparkSession, root: str) -> DataFrame:
    """Current contract-to-account bridge."""
    return B.contract_link_current(catalog.contract_accounts(spark, root))


def contract_search_profile(spark: SparkSession, root: str) -> DataFrame:
    """Searches per month and contract, by the accounts linked when each search was made."""
    return B.contract_search_profile(catalog.search_log(spark, root), catalog.contract_accounts(spark, root))


def household_profile(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """What each household watches and searches for: all contracts and accounts ever tied together."""
    return B.household_profile(
        catalog.viewing_log(spark, root), catalog.search_log(spark, root), catalog.contract_accounts(spark, root), start, end
    )


def unified_profile(spark: SparkSession, root: str) -> DataFrame:
    """Viewing profile joined with the linked account's interest shift."""
    return B.unified_profile(viewing_profile(spark, root), contract_link_current(spark, root), interest_shift(spark, root))


def bridge_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Profiled contracts that are linked, searching, and returning."""
    return B.bridge_coverage(
        viewing_profile(spark, root),
        contract_link_current(spark, root),
        catalog.search_log(spark, root),
        interest_shift(spark, root),
    )


def change_rate_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Share of changed interest among linked customers, per activity level."""
    return B.change_rate_by_activity(unified_profile(spark, root))


def watch_vs_search_genre(spark: SparkSession, root: str) -> DataFrame:
    """Customers per (favourite viewing category, latest-month search genre)."""
    return B.watch_vs_search_genre(unified_profile(spark, root))


# ---------------------------------------------------------------- ingestion and quality


def viewing_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed, flattened viewing records, every record kept."""
    return QL.viewing_log_ingest(catalog.viewing_log(spark, root))


def viewing_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One flattened row per viewing document id."""
    return QL.viewing_log_dedup(catalog.viewing_log(spark, root))


def viewing_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """Viewing records per file and first failing check (or clean)."""
    return QL.viewing_log_validation(catalog.viewing_log(spark, root))


def search_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Search events with month and file date, values unchanged."""
    return QL.search_log_ingest(catalog.search_log(spark, root))


def search_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per search event id."""
    return QL.search_log_dedup(catalog.search_log(spark, root))


def search_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """Search events per file day and data-quality problem."""
    return QL.search_log_validation(catalog.search_log(spark, root))


def late_search_events(spark: SparkSession, root: str) -> DataFrame:
    """Per file day: late events, largest lateness, and late events of an earlier month."""
    return QL.late_search_events(catalog.search_log(spark, root))


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Contracts and accounts holding at least 1% of their log's rows."""
    return QL.hot_key_report(catalog.viewing_log(spark, root), catalog.search_log(spark, root), 1.0)


# ---------------------------------------------------------------- approximate


# ---------------------------------------------------------------- spelling variants


def keyword_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Keywords grouped by normal form, with volume and most common spelling."""
    return K.keyword_variant_groups(catalog.search_log(spark, root))


def monthly_top_title_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most searched normal form per month."""
    return K.monthly_top_title_normalized(catalog.search_log(spark, root))


def keyword_spelling_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Normal forms joined into clusters through chains of one-character edits."""
    return K.keyword_spelling_clusters(catalog.search_log(spark, root))


def keyword_spelling_repair(spark: SparkSession, root: str) -> DataFrame:
    """The title that each search keyword most likely meant."""
    return K.keyword_spelling_repair(catalog.search_log(spark, root))


# ---------------------------------------------------------------- published tables


def viewing_profile_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The April profile built day batch by day batch into a new store, then published."""
    job = IncrementalProfile(spark, scratch_path(spark, "viewing_profile_incremental"))
    job.resume(catalog.viewing_log(spark, root), batch_size=7)
    return job.publish()


# ---------------------------------------------------------------- streams over the stored tables
#
# Each job streams the stored table of the data root through its streaming plan,
# with progress, state and output in a new folder under the checkpoint root,
# and returns the published table once every file present is consumed.


def _stream_path(root: str, table: str) -> str:
    """The table as a pattern, which a stream reads alike whether it is a file or a folder of files."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def _viewing_source(spark: SparkSession, root: str) -> DataFrame:
    return ST.viewing_stream(spark, _stream_path(root, catalog.VIEWING_LOG))


def _search_source(spark: SparkSession, root: str) -> DataFrame:
    return ST.search_stream(spark, _stream_path(root, catalog.SEARCH_LOG))


def streaming_viewing_profile(spark: SparkSession, root: str) -> DataFrame:
    """April viewing profile kept by a stream over the viewing table."""
    paths = ST.StreamPaths(scratch_path(spark, "streaming_viewing_profile"))
    return ST.viewing_profile_stream(_viewing_source(spark, root), paths).read()


def streaming_daily_active_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts and records per file day kept by a stream."""
    paths = ST.StreamPaths(scratch_path(spark, "streaming_daily_active_contracts"))
    return ST.daily_active_contracts_stream(_viewing_source(spark, root), paths).read()


def streaming_viewing_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records, viewing time and first/last day per contract kept by a stream."""
    paths = ST.StreamPaths(scratch_path(spark, "streaming_viewing_totals"))
    return ST.viewing_totals_stream(_viewing_source(spark, root), paths).read()


def streaming_top_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Monthly top keyword per user kept by a stream."""
    paths = ST.StreamPaths(scratch_path(spark, "streaming_top_keyword"))
    return ST.top_keyword_stream(_search_source(spark, root), paths).read()


def streaming_keyword_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Searches per keyword and hourly event-time window kept by a stream."""
    paths = ST.StreamPaths(scratch_path(spark, "streaming_keyword_counts_hourly"))
    return ST.keyword_counts_hourly_stream(_search_source(spark, root), paths).read()


def streaming_late_event_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Late search events per file day kept by a stream."""
    paths = ST.StreamPaths(scratch_path(spark, "streaming_late_event_monitor"))
    return ST.late_event_monitor_stream(_search_source(spark, root), paths).read()


def streaming_search_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each search event emitted once by a deduplicating stream."""
    paths = ST.StreamPaths(scratch_path(spark, "streaming_search_dedup"))
    out = ST.search_dedup_stream(_search_source(spark, root), paths)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- live model calls
#
# Offline runs use the rule backend, which answers like a model with the rule
# genres; pass another backend factory to the operators for a real model.


def _live_dictionary(spark: SparkSession, keywords: DataFrame, run_id: str, name: str) -> DataFrame:
    calls = L.classify_keywords_live(keywords, L.rules_backend, run_id=run_id)
    stored = L.record_calls(calls, scratch_path(spark, name))
    return R.keyword_dictionary(stored)


def classify_keywords_live(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct search keyword classified through the model backend, with a status."""
    keywords = catalog.search_log(spark, root).select("keyword")
    return _live_dictionary(spark, keywords, "all", "classify_keywords_live").select(
        "keyword", "genre", "status", "call_id"
    )


def genre_enrichment_live(spark: SparkSession, root: str) -> DataFrame:
    """Monthly top keywords with genres from live model calls on their distinct keywords."""
    top = monthly_top_keyword(spark, root)
    dictionary = _live_dictionary(
        spark, top.select(F.col("most_search").alias("keyword")), "months", "genre_enrichment_live"
    )
    return G.enrich_with_dictionary(top, dictionary)


# ---------------------------------------------------------------- learned genres and segments


def keyword_genre_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Genres of all distinct top keywords from a model trained on human labels.

    The model and its held-out report are stored under the checkpoint root.
    """
    labels = catalog.keyword_labels(spark, root)
    model, report = ML.train_genre_model(labels, label_consensus(spark, root))
    ML.save_genre_model(spark, model, report, scratch_path(spark, "keyword_genre_model"))
    return ML.predict_genres(model, monthly_top_keyword(spark, root), keyword_col="most_search")


def keyword_genre_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Consensus genres spread to unlabelled keywords through users who search both."""
    return PG.propagate_genres(catalog.search_log(spark, root), label_consensus(spark, root))


def viewing_segments(spark: SparkSession, root: str) -> DataFrame:
    """Contracts clustered into viewing segments by their category shares."""
    return ML.viewing_segments(category_share_per_contract(spark, root))


def lapse_risk(
    spark: SparkSession, root: str, start: str = vocab.DEFAULT_VIEWING_START, end: str = vocab.DEFAULT_VIEWING_END
) -> DataFrame:
    """How likely each contract is to watch nothing in the week after the range."""
    return ML.lapse_risk(catalog.viewing_log(spark, root), start, end)

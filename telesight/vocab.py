"""Fixed vocabularies of the service: content categories, genres and keyword rules.

Values here define results and must stay exactly as written (Unicode NFC).
"""

from __future__ import annotations

# Service codes (AppName) of each content category.  Codes match exactly:
# case and blanks matter, so "kplus" or " VOD" are not in any category.
CATEGORY_CODES: dict[str, tuple[str, ...]] = {
    "tv": ("CHANNEL", "DSHD", "KPLUS", "KPlus", "APP"),
    "movies": ("VOD", "FIMS_RES", "BHD_RES", "VOD_RES", "FIMS", "BHD", "DANET"),
    "entertainment": ("RELAX",),
    "kids": ("CHILD",),
    "sports": ("SPORT",),
}

# Category of every code outside the vocabulary, of a null code and of a record
# whose payload could not be parsed.
ERROR_CATEGORY = "error"

# Display label of each category (Vietnamese), used by favourite and taste.
CATEGORY_LABELS: dict[str, str] = {
    "tv": "Truyền Hình",
    "movies": "Phim Truyện",
    "sports": "Thể Thao",
    "kids": "Thiếu Nhi",
    "entertainment": "Giải Trí",
}

# Favourite-category tie order: on equal totals the earlier category wins.
FAVOURITE_TIE_ORDER: tuple[str, ...] = ("tv", "movies", "sports", "kids", "entertainment")

# Order in which category labels are joined into the taste string.
TASTE_ORDER: tuple[str, ...] = ("entertainment", "movies", "sports", "kids", "tv")

# Column order of the published viewing profile.
PROFILE_CATEGORY_COLUMNS: tuple[str, ...] = (
    "error", "entertainment", "movies", "kids", "sports", "tv",
)
PROFILE_COLUMNS: tuple[str, ...] = (
    "contract", *PROFILE_CATEGORY_COLUMNS, "active", "most_watch", "taste",
)
ALL_CATEGORIES: tuple[str, ...] = ("tv", "movies", "sports", "kids", "entertainment", "error")

# A contract with at least this many distinct active days is "High", else "Low".
ACTIVE_DAYS_THRESHOLD = 15

# Default day range of the viewing profile, inclusive.
DEFAULT_VIEWING_START = "20220401"
DEFAULT_VIEWING_END = "20220430"

# Default pair of search months compared by the interest shift.
DEFAULT_PERIODS: tuple[str, str] = ("202206", "202207")

# The 14 genres a keyword may get.  Anything else is not a valid genre.
GENRES: tuple[str, ...] = (
    "Action", "Romance", "Comedy", "Horror", "Animation", "Drama", "C Drama",
    "K Drama", "Sports", "Music", "Reality Show", "TV Channel", "News", "Other",
)
FALLBACK_GENRE = "Other"

# Offline keyword rules.  First, exact case-sensitive keywords and their genre.
EXACT_KEYWORD_GENRES: dict[str, str] = {
    "thuyếtminh": "Other",
    "bigfoot": "Horror",
    "capdoi": "Romance",
    "ARGEN": "Sports",
    "nhật ký": "Drama",
    "PENT": "C Drama",
    "running": "Reality Show",
    "VTV3": "TV Channel",
}

# Then substrings of the lower-cased keyword, checked in this order.
SUBSTRING_GENRES: tuple[tuple[str, str], ...] = (
    ("vtv", "TV Channel"),
    ("htv", "TV Channel"),
    ("channel", "TV Channel"),
    ("running", "Reality Show"),
    ("master key", "Reality Show"),
    ("reality", "Reality Show"),
    ("sex", "Romance"),
    ("romantic", "Romance"),
    ("love", "Romance"),
    ("potter", "Drama"),
    ("hogwarts", "Drama"),
)

# Keywords sent to a language model in one call.
MODEL_BATCH_SIZE = 50

# Published table names of the database sink.
PROFILE_TABLE = "customer_content_consumption_profile"
TRENDING_TABLE = "user_behavior_trending"

# Header names of the original exports, restored on request by the CSV sinks.
#: Headers of the finished monthly genre tables.
ENRICHED_EXPORT_NAMES: dict[str, str] = {"user_id": "user_id", "most_search": "Most_Search", "genre": "Genre"}

PROFILE_EXPORT_NAMES: dict[str, str] = {
    "contract": "Contract",
    "error": "Error",
    "entertainment": CATEGORY_LABELS["entertainment"],
    "movies": CATEGORY_LABELS["movies"],
    "kids": CATEGORY_LABELS["kids"],
    "sports": CATEGORY_LABELS["sports"],
    "tv": CATEGORY_LABELS["tv"],
    "active": "Active",
    "most_watch": "MostWatch",
    "taste": "Taste",
}

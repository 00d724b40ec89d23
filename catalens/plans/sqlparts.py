"""SQL fragments shared by the DuckDB statements of the plans."""

# A listed date (yyyy-M-d, one- or two-digit month and day) as a DATE; null when not a calendar date.
LISTED_DATE = (
    "CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
    "THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
)

# One row per review_id: re-delivered rows are exact copies.
UNIQUE_REVIEWS = "(SELECT DISTINCT * FROM reviews)"

# One row per (asin, similar_seq).
UNIQUE_EDGES = "(SELECT DISTINCT * FROM similar_edges)"


def listed_date(col: str) -> str:
    return LISTED_DATE.format(col=col)

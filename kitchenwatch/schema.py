"""Input table schemas and constants for the values in inspection records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Record columns that the jobs process. All are ingested as strings.
RECORD_COLUMNS = (
    "camis",
    "dba",
    "boro",
    "zipcode",
    "cuisine_description",
    "inspection_date",
    "action",
    "violation_code",
    "critical_flag",
    "score",
    "grade",
)
# The full record: the columns above plus three pass-through columns.
STORED_COLUMNS = (*RECORD_COLUMNS, "street", "violation_description", "record_date")

# Chronological sort order. Rows from the same visit share a date, so row_id is the tiebreaker.
TIME_ORDER = ("inspection_date", "row_id")
# Sort by establishment, then chronologically.
ESTABLISHMENT_ORDER = ("camis", *TIME_ORDER)

# Values of critical_flag.
CRITICAL = "Critical"
NOT_CRITICAL = "Not Critical"
NOT_APPLICABLE = "Not Applicable"

# Values of grade: letter grades map to a score range, and pending grades mean "not graded yet".
LETTER_GRADES = ("A", "B", "C")
PENDING_GRADES = ("N", "Z", "P")

# Substrings of action that indicate cited violations, or a closed or reopened establishment.
VIOLATIONS_CITED = "Violations were cited"
CLOSED_OR_REOPENED = "Establishment"

# Placeholders for missing strings and for the lagged values of a first record, respectively.
MISSING = "N/A"
UNKNOWN = "Unknown"
# Sentinel year for establishments that have not been inspected yet.
NOT_INSPECTED_YEAR = 1900


def string_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL fragment that declares the given columns as strings."""
    return ", ".join(f"{name} string" for name in columns)


TABLE_SCHEMAS = {
    "inspections": f"row_id bigint, {string_columns_ddl(STORED_COLUMNS)}",
    "inspection_updates": (
        "update_id bigint, row_id bigint, changed_at timestamp_ntz, withdrawn boolean, "
        f"{string_columns_ddl(STORED_COLUMNS)}"
    ),
    "feed_pages": (
        "fetch_id bigint, pull_id bigint, page_offset bigint, page_limit int, "
        "fetched_at timestamp_ntz, status_code int, body string"
    ),
    "name_requests": "request_id bigint, name string, requested_at timestamp_ntz",
    "boroughs": "boro_name string, geometry binary",
}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast if ``df`` is missing required columns, listing all of them in the error."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"the input lacks the columns {', '.join(missing_columns)}")

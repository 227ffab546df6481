"""Column names and types of the marketing contact log and the daily offer tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of a contact-log export, in file order, with their fixed types.
LOG_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("tactic_id", T.StringType()),
    ("client_id", T.StringType()),
    ("campaign_id", T.StringType()),
    ("campaign_name", T.StringType()),
    ("deployment_date", T.DateType()),
    ("channel", T.StringType()),
    ("creative_id", T.StringType()),
    ("segment", T.StringType()),
    ("offer_type", T.StringType()),
    ("response_flag", T.IntegerType()),
    ("response_date", T.DateType()),
    ("conversion_flag", T.IntegerType()),
    ("conversion_date", T.DateType()),
    ("revenue", T.DoubleType()),
)

LOG_COLUMNS: tuple[str, ...] = tuple(name for name, _ in LOG_FIELDS)

# The stored log adds the time each row landed.
DEPLOYMENT_COLUMNS: tuple[str, ...] = LOG_COLUMNS + ("loaded_at",)

# Outcome columns that a late correction may overwrite.
OUTCOME_COLUMNS: tuple[str, ...] = (
    "response_flag",
    "response_date",
    "conversion_flag",
    "conversion_date",
    "revenue",
)

# Columns produced by the contact-frequency features.
FREQUENCY_COLUMNS: tuple[str, ...] = (
    "days_since_last_contact",
    "contact_number",
    "contacts_last_30d",
    "contacts_last_60d",
    "contacts_last_90d",
)

# Upper-case header names used by contact-log CSV exports.
LOG_HEADER = ",".join(name.upper() for name in LOG_COLUMNS)


def log_schema() -> T.StructType:
    """Fixed schema of a contact-log CSV export (every column nullable)."""
    return T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])


def deployment_schema() -> T.StructType:
    """Schema of the stored contact log: the export columns plus ``loaded_at``."""
    return T.StructType(
        [T.StructField(n, t, True) for n, t in LOG_FIELDS]
        + [T.StructField("loaded_at", T.TimestampNTZType(), True)]
    )

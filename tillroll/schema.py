"""Table layouts and the fixed values the invoice format defines."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared column lengths of the detail table: venue codes and invoice numbers.
VENUE_ID_MAX = 12
INVOICE_ID_MAX = 32

# Money text that means "no amount": loaded as 0, never rejected.
MISSING_TOKENS = ("NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan", "None")

# Amounts are kept to 4 decimals; an amount must stay below 10^14 in absolute value.
AMOUNT_SCALE = 4
AMOUNT_LIMIT = 10**14

# Exact money arithmetic: per-row rounding to 4 decimals, sums without drift.
MONEY = T.DecimalType(38, AMOUNT_SCALE)

# Landing file names the job reads: /landing/<team>/invoices_<8 digits>.csv.
ELIGIBLE_PATH_PATTERN = r"^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)\z"

# Header names of the invoice fields; the money column is `total`, else `amount`.
VENUE_FIELD = "venue_id"
INVOICE_FIELD = "invoice_id"
TIME_FIELD = "datetime_created"
MONEY_FIELDS = ("total", "amount")

# Validation reasons, in the order they are tested: the first that applies wins.
REASONS = ("malformed", "timestamp", "amount", "venue_id", "invoice_id")

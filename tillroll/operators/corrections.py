"""Finding and mending gaps and errors in the stored history.

Venue codes that do not fit their directory entry, invoices that count twice, totals
that changed after they were reported, and days without a delivery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.values import day_of, money, ntz_literal
from tillroll.schema import ELIGIBLE_PATH_PATTERN

# Invoices dated before their venue's opening day.
VENUE_OPENING_GAPS_SQL = """
SELECT d.venue_id, v.venue_name, v.opened_on, MIN(d.datetime_created) AS first_created,
       CAST(v.opened_on - CAST(MIN(d.datetime_created) AS DATE) AS INTEGER) AS gap_days,
       COUNT(*) AS early_rows, CAST(SUM(CAST(d.amount AS DECIMAL(38,4))) AS DOUBLE) AS early_amount
FROM invoice_detail d JOIN venues v ON v.venue_id = d.venue_id
WHERE CAST(d.datetime_created AS DATE) < v.opened_on
GROUP BY d.venue_id, v.venue_name, v.opened_on
"""

# Invoices of February 2025 loaded after the report of 3 March.
RESTATED_MONTH_TOTALS_SQL = """
WITH known AS (SELECT batch_id FROM file_ledger GROUP BY 1
               HAVING MIN(processed_at) <= TIMESTAMP '2025-03-03 12:00:00'),
d AS (SELECT *, CAST(amount AS DECIMAL(38,4)) AS a, batch_id IN (SELECT batch_id FROM known) AS k
      FROM invoice_detail WHERE venue_id IS NOT NULL
      AND datetime_created >= TIMESTAMP '2025-02-01' AND datetime_created < TIMESTAMP '2025-03-01')
SELECT venue_id, COUNT(*) FILTER (NOT k) AS late_rows, CAST(SUM(a) FILTER (k) AS DOUBLE) AS reported_amount,
       CAST(SUM(a) AS DOUBLE) AS current_amount
FROM d GROUP BY 1 HAVING COUNT(*) FILTER (NOT k) > 0
"""

# Owed days that no file of the team is dated, in unbroken runs.
MISSING_DELIVERIES_SQL = r"""
WITH named AS (
  SELECT regexp_extract(path, '^/landing/([^/]+)/', 1) AS team,
         CAST(try_strptime(regexp_extract(path, '([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS day
  FROM (SELECT path FROM landing_files UNION SELECT path FROM file_ledger) p
  WHERE regexp_full_match(path, '/landing/[^/]+/invoices_[0-9]{8}\.csv')),
delivered AS (SELECT DISTINCT team, day FROM named WHERE day IS NOT NULL),
owed AS (SELECT team, CAST(UNNEST(generate_series(MIN(day), (SELECT MAX(day) FROM delivered), INTERVAL 1 DAY)) AS DATE) AS day
         FROM delivered GROUP BY team),
missing AS (SELECT team, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY team ORDER BY day) AS INTEGER) AS run
            FROM owed ANTI JOIN delivered USING (team, day))
SELECT team, MIN(day) AS first_missing, MAX(day) AS last_missing, COUNT(*) AS days,
       MAX(day) = (SELECT MAX(day) FROM delivered) AS ongoing
FROM missing GROUP BY team, run
"""

# The row of the batch processed last for each invoice; rows without a number all stay.
SETTLED_INVOICES_SQL = """
WITH l AS (SELECT batch_id, MAX(processed_at) AS p FROM file_ledger GROUP BY 1),
r AS (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY venue_id, invoice_id
        ORDER BY p DESC NULLS LAST, d.batch_id DESC, datetime_created DESC NULLS LAST, amount DESC) AS place,
        COUNT(*) OVER (PARTITION BY venue_id, invoice_id) - 1 AS dropped
      FROM invoice_detail d LEFT JOIN l ON l.batch_id = d.batch_id)
SELECT venue_id, invoice_id, datetime_created, amount, batch_id,
       CASE WHEN invoice_id IS NULL THEN 0 ELSE dropped END AS dropped_rows
FROM r WHERE invoice_id IS NULL OR place = 1
"""

# Codes read as numbers regain their directory form where it is the only one of that number.
REPAIRED_VENUE_CODES_SQL = r"""
WITH codes AS (SELECT ltrim(venue_id, '0') AS number, MIN(venue_id) AS code FROM venues
               WHERE regexp_full_match(venue_id, '[0-9]+') GROUP BY 1 HAVING COUNT(DISTINCT venue_id) = 1)
SELECT d.venue_id AS stored_venue_id,
       CASE WHEN d.venue_id IN (SELECT venue_id FROM venues) THEN d.venue_id
            WHEN d.venue_id = 'nan' THEN NULL ELSE COALESCE(c.code, d.venue_id) END AS venue_id,
       invoice_id, datetime_created, amount, batch_id
FROM invoice_detail d LEFT JOIN codes c
  ON regexp_full_match(d.venue_id, '[0-9]+(\.0)?') AND c.number = ltrim(regexp_replace(d.venue_id, '\.0$', ''), '0')
"""


def venue_opening_gaps(detail: DataFrame, venues: DataFrame) -> DataFrame:
    """Venues with invoices dated before the directory's opening day.

    The detail rows are summed by venue and day before they meet the directory.
    """
    per_day = detail.where("venue_id is not null and datetime_created is not null").groupBy(
        "venue_id", day_of("datetime_created").alias("day")
    )
    per_day = per_day.agg(
        F.min("datetime_created").alias("first"), F.count("*").alias("rows"), F.sum(money("amount")).alias("amount")
    )
    opened = venues.where("opened_on is not null").select("venue_id", "venue_name", "opened_on")
    early = per_day.join(opened, "venue_id").where("day < opened_on").groupBy("venue_id", "venue_name", "opened_on")
    return early.agg(
        F.min("first").alias("first_created"),
        F.date_diff("opened_on", F.min("day")).alias("gap_days"),
        F.sum("rows").alias("early_rows"),
        F.sum("amount").cast("double").alias("early_amount"),
    )


def restated_totals(detail: DataFrame, ledger: DataFrame, month: dt.date, reported_at: dt.datetime) -> DataFrame:
    """Venues with invoices of ``month`` loaded after ``reported_at``: their total then and now.

    A batch was known from its first ledger entry on; one without an entry is late.
    """
    following = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    first, end = (ntz_literal(dt.datetime.combine(day, dt.time())) for day in (month.replace(day=1), following))
    created = F.col("datetime_created")
    rows = detail.where(F.col("venue_id").isNotNull() & (created >= first) & (created < end))
    per_batch = rows.groupBy("venue_id", "batch_id").agg(F.count("*").alias("rows"), F.sum(money("amount")).alias("amount"))
    in_time = F.col("processed_at").cast("timestamp_ntz") <= ntz_literal(reported_at)
    known = ledger.where(in_time).select("batch_id", F.lit(True).alias("known")).distinct()
    totals = per_batch.join(known, "batch_id", "left").groupBy("venue_id").agg(
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).alias("late_rows"),
        F.sum(F.when(F.col("known"), F.col("amount"))).cast("double").alias("reported_amount"),
        F.sum("amount").cast("double").alias("current_amount"),
    )
    return totals.where("late_rows > 0")


def missing_deliveries(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Runs of days for which a team delivered no file, from its first delivery to the last one of any team."""
    digits = F.regexp_extract("path", r"([0-9]{4})([0-9]{2})([0-9]{2})\.csv\z", 0)
    date = F.concat_ws("-", F.substr(digits, F.lit(1), F.lit(4)), F.substr(digits, F.lit(5), F.lit(2)), F.substr(digits, F.lit(7), F.lit(2)))
    paths = files.select("path").unionByName(ledger.select("path")).where(F.col("path").rlike(ELIGIBLE_PATH_PATTERN))
    team = F.regexp_extract("path", ELIGIBLE_PATH_PATTERN, 1).alias("team")
    delivered = paths.select(team, date.try_cast("date").alias("day")).where("day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy("team").orderBy("day"))
    latest = delivered.agg(F.max("day")).scalar()
    gaps = delivered.withColumn("following", following).select(
        "team",
        F.date_add("day", 1).alias("first_missing"),
        F.coalesce(F.date_sub("following", 1), latest).alias("last_missing"),
        F.col("following").isNull().alias("ongoing"),
    )
    days = (F.date_diff("last_missing", "first_missing") + 1).cast("bigint").alias("days")
    return gaps.where("first_missing <= last_missing").select("team", "first_missing", "last_missing", days, "ongoing")


def settle_resent(detail: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row for each invoice, that of the batch processed last, and how many others it replaces.

    Rows without an invoice number stay as they are. Ties between batches go to the greatest
    batch_id, then to the latest time and the greatest amount.
    """
    processed = ledger.groupBy("batch_id").agg(F.max("processed_at").alias("processed_at"))
    newest = F.max(F.struct("processed_at", "batch_id", "datetime_created", "amount")).alias("newest")
    numbered = detail.where("invoice_id is not null").join(processed, "batch_id", "left")
    settled = numbered.groupBy("venue_id", "invoice_id").agg(newest, (F.count("*") - 1).alias("dropped_rows"))
    columns = ["venue_id", "invoice_id", "datetime_created", "amount", "batch_id", "dropped_rows"]
    unnumbered = detail.where("invoice_id is null").withColumn("dropped_rows", F.lit(0).cast("bigint"))
    return settled.select("*", "newest.*").select(columns).unionByName(unnumbered.select(columns))


def repair_venue_codes(detail: DataFrame, venues: DataFrame) -> DataFrame:
    """Detail rows with venue codes as the directory writes them; the stored code is ``stored_venue_id``.

    A code that was read as a number (``1148.0``) regains its zeros if the directory has one
    code of that number, and ``nan`` becomes null. Codes the directory knows, and all others, stay.
    """

    def number(code: str) -> Column:
        return F.when(F.col(code).rlike(r"^[0-9]+(\.0)?\z"), F.regexp_replace(code, r"^0+|\.0\z", "")).otherwise(F.col(code))

    listed = venues.groupBy(number("venue_id").alias("number")).agg(F.collect_set("venue_id").alias("codes"))
    stored = F.col("stored_venue_id")
    whole = F.filter("codes", lambda code: code.rlike(r"^[0-9]+\z"))
    repaired = (
        F.when(F.array_contains("codes", stored), stored)
        .when(stored == "nan", F.lit(None))
        .when(stored.rlike(r"^[0-9]+(\.0)?\z") & (F.size(whole) == 1), whole[0])
        .otherwise(stored)
    )
    rows = detail.withColumnRenamed("venue_id", "stored_venue_id").withColumn("number", number("stored_venue_id"))
    return rows.join(listed, "number", "left").select(
        "stored_venue_id", repaired.alias("venue_id"), "invoice_id", "datetime_created", "amount", "batch_id"
    )

"""Reading landing files as CSV, each file with its own header.

Headers drift between files (reordered columns, ``total`` or ``amount`` as
the money column, extra free-text fields), so a multi-file CSV scan that binds
columns by position would silently swap values. Instead every file's header
is read once into a per-file *layout* (field positions by name), broadcast to
the data lines, and each line's fields are picked by that layout. The whole
scan is one pass of built-in expressions over the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import csv_field, csv_fields, csv_value, field_position, header_names
from tillroll.functions.values import DECIMAL_NUMBER, INTEGER_NUMBER, parse_invoice_time
from tillroll.schema import INVOICE_FIELD, MISSING_TOKENS, MONEY_FIELDS, TIME_FIELD, VENUE_FIELD
from tillroll.sources.landing import LandingArea
from tillroll.sources.tables import spread_for_cpu

INVOICE_TEXT_COLUMNS = ["venue_id", "invoice_id", "datetime_created", "amount"]

# Header of each eligible file with the positions of the invoice fields.
FILE_HEADERS_SQL = r"""
WITH h AS (
  SELECT l.file_id, l.text AS header, string_split(l.text, ',') AS names
  FROM landing_lines l JOIN landing_files f USING (file_id)
  WHERE l.line_no = 1 AND regexp_full_match(f.path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$')),
p AS (
  SELECT file_id, header, CAST(len(names) AS INTEGER) AS n_columns,
         CAST(NULLIF(list_position(names, 'venue_id'), 0) AS INTEGER) AS venue_pos,
         CAST(NULLIF(list_position(names, 'invoice_id'), 0) AS INTEGER) AS invoice_pos,
         CAST(NULLIF(list_position(names, 'datetime_created'), 0) AS INTEGER) AS time_pos,
         CAST(COALESCE(NULLIF(list_position(names, 'total'), 0), NULLIF(list_position(names, 'amount'), 0)) AS INTEGER) AS amount_pos
  FROM h)
SELECT *, CAST(n_columns - (venue_pos IS NOT NULL)::INT - (invoice_pos IS NOT NULL)::INT
               - (time_pos IS NOT NULL)::INT - (amount_pos IS NOT NULL)::INT AS INTEGER) AS extra_columns
FROM p
"""

# Each eligible header with fields named exactly total renamed to amount.
RENAME_COLUMNS_SQL = r"""
SELECT l.file_id, l.text AS header,
       array_to_string(list_transform(string_split(l.text, ','), lambda x: CASE WHEN x = 'total' THEN 'amount' ELSE x END), ',') AS renamed
FROM landing_lines l JOIN landing_files f USING (file_id)
WHERE l.line_no = 1 AND regexp_full_match(f.path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$')
"""


# Quote-aware split of every data line of the eligible files, with the header names.
CSV_LINES_CTE = r"""WITH elig AS (
  SELECT file_id FROM landing_files
  WHERE regexp_full_match(path, '^/landing/([^/]+)/(invoices_[0-9]{8}\.csv)$')),
hdr AS (
  SELECT l.file_id, string_split(l.text, ',') AS names
  FROM landing_lines l JOIN elig USING (file_id) WHERE l.line_no = 1),
raw AS (
  SELECT l.file_id, l.line_no, h.names,
         regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS pieces
  FROM landing_lines l JOIN hdr h USING (file_id)
  WHERE l.line_no > 1 AND l.text <> ''),
lines AS (
  SELECT file_id, line_no, names, CAST(len(pieces) AS INTEGER) AS n_fields,
         len(pieces) = len(names) AS well_formed,
         list_transform(pieces, lambda x: NULLIF(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                                                  THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS vals
  FROM raw)
"""

# All-text invoice rows of the eligible files, fields matched by header name.
CSV_SCAN_SQL = CSV_LINES_CTE + r"""SELECT file_id, line_no, n_fields,
  CASE WHEN well_formed THEN vals[NULLIF(list_position(names, 'venue_id'), 0)] END AS venue_id,
  CASE WHEN well_formed THEN vals[NULLIF(list_position(names, 'invoice_id'), 0)] END AS invoice_id,
  CASE WHEN well_formed THEN vals[NULLIF(list_position(names, 'datetime_created'), 0)] END AS datetime_created,
  CASE WHEN well_formed THEN vals[COALESCE(NULLIF(list_position(names, 'total'), 0), NULLIF(list_position(names, 'amount'), 0))] END AS amount
FROM lines
"""

# Well-formed rows of four-field files, aligned by position.
UNION_BY_POSITION_SQL = CSV_LINES_CTE + r"""SELECT file_id, line_no, vals[1] AS c1, vals[2] AS c2, vals[3] AS c3, vals[4] AS c4
FROM lines WHERE well_formed AND len(names) = 4
"""

# Well-formed rows of all eligible files, aligned by exact header name.
UNION_BY_NAME_SQL = CSV_LINES_CTE + r"""
SELECT file_id, line_no,
  vals[NULLIF(list_position(names, 'venue_id'), 0)] AS venue_id,
  vals[NULLIF(list_position(names, 'invoice_id'), 0)] AS invoice_id,
  vals[NULLIF(list_position(names, 'datetime_created'), 0)] AS datetime_created,
  vals[NULLIF(list_position(names, 'total'), 0)] AS total,
  vals[NULLIF(list_position(names, 'amount'), 0)] AS amount,
  vals[NULLIF(list_position(names, 'note'), 0)] AS note
FROM lines WHERE well_formed
"""

# Identifiers of the well-formed rows as written, with the declared length flags.
CAST_IDS_SQL = CSV_LINES_CTE + r"""
SELECT file_id, line_no, venue_id, invoice_id,
       venue_id IS NULL OR length(venue_id) <= 12 AS venue_ok,
       invoice_id IS NULL OR length(invoice_id) <= 32 AS invoice_ok
FROM (SELECT file_id, line_no,
             vals[NULLIF(list_position(names, 'venue_id'), 0)] AS venue_id,
             vals[NULLIF(list_position(names, 'invoice_id'), 0)] AS invoice_id
      FROM lines WHERE well_formed)
"""


def header_layout(header: F.Column) -> list[F.Column]:
    """Layout columns of a header line: names, field count and invoice field positions."""
    names = header_names(header)
    return [
        header.alias("header"),
        names.alias("names"),
        F.size(names).cast("int").alias("n_columns"),
        field_position(names, VENUE_FIELD).alias("venue_pos"),
        field_position(names, INVOICE_FIELD).alias("invoice_pos"),
        field_position(names, TIME_FIELD).alias("time_pos"),
        F.coalesce(*[field_position(names, n) for n in MONEY_FIELDS]).alias("amount_pos"),
    ]


def file_layouts(area: LandingArea, files: DataFrame | None = None) -> DataFrame:
    """Header of each eligible file that has a line 1, mapped onto the invoice fields.

    Columns: ``file_id, path, header, names, n_columns`` and the 1-based
    positions ``venue_pos, invoice_pos, time_pos, amount_pos`` (``total``
    before ``amount``), null when the header lacks the field.
    """
    files = area.manifest if files is None else files
    return (
        area.lines.where(F.col("line_no") == 1)
        .join(files.select("file_id", "path"), "file_id")
        .select("file_id", "path", *header_layout(F.col("text")))
    )


def file_headers(area: LandingArea) -> DataFrame:
    """Header drift report: positions of the invoice fields in each eligible file."""
    known = [c for c in ("venue_pos", "invoice_pos", "time_pos", "amount_pos")]
    matched = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in known), F.lit(0))
    return file_layouts(area).select(
        "file_id",
        "header",
        "n_columns",
        *known,
        (F.col("n_columns") - matched).cast("int").alias("extra_columns"),
    )


def data_lines(area: LandingArea, layouts: DataFrame) -> DataFrame:
    """Non-empty lines after the header, joined to their file's layout, fields split."""
    lines = spread_for_cpu(area.lines.where((F.col("line_no") > 1) & (F.col("text") != "")))
    # One row for each file, so that the lines stay where they were read.
    return split_fields(lines.join(F.broadcast(layouts), "file_id"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``n_fields`` and ``well_formed`` to lines that carry their layout."""
    return (
        lines.withColumn("fields", csv_fields("text"))
        .withColumn("n_fields", F.size("fields").cast("int"))
        .withColumn("well_formed", F.col("n_fields") == F.col("n_columns"))
    )


def file_content_lines(files: DataFrame) -> DataFrame:
    """Data lines of whole files given with their text (``file_id, path, content``).

    The header is taken from the same row as the lines, so no join is needed:
    this works on a stream of arriving files as well as on a static frame.
    """
    body = F.regexp_replace(F.col("content"), r"\n$", "").alias("body")
    # The layout is taken before the lines are spread out: beside them, it would be taken from
    # the whole text again for each line.
    with_layout = (
        files.where(F.length("content") > 0)
        .select("file_id", "path", body)
        .select("file_id", "path", *header_layout(F.substring_index("body", "\n", 1)), F.split("body", "\n", -1).alias("texts"))
        .select("*", F.posexplode("texts").alias("pos", "text"))
        .drop("texts")
    )
    lines = with_layout.select(
        "*", (F.col("pos") + 1).cast("int").alias("line_no")
    ).where((F.col("line_no") > 1) & (F.col("text") != ""))
    return split_fields(lines.drop("pos"))


def _pick(position: str) -> F.Column:
    return F.when(F.col("well_formed"), csv_field(F.col("fields"), F.col(position)))


def csv_scan(area: LandingArea, files: DataFrame | None = None) -> DataFrame:
    """All-text invoice rows of the given (default: all eligible) files.

    Fields are matched by header name; ``amount`` takes ``total``, else
    ``amount``. A row whose field count differs from its header's is
    malformed: it stays, with all four text columns null.
    """
    layouts = file_layouts(area, files)
    return csv_scan_lines(data_lines(area, layouts))


def csv_scan_lines(lines: DataFrame) -> DataFrame:
    """The invoice text columns of split data lines (see :func:`data_lines`)."""
    return lines.select(
        "file_id",
        "path",
        "line_no",
        "text",
        "n_fields",
        "n_columns",
        "well_formed",
        _pick("venue_pos").alias("venue_id"),
        _pick("invoice_pos").alias("invoice_id"),
        _pick("time_pos").alias("datetime_created"),
        _pick("amount_pos").alias("amount"),
        F.col("amount_pos").isNotNull().alias("has_money_column"),
    )


def header_union(layouts: DataFrame) -> list[str]:
    """Union of header names across files, invoice fields first (metadata only)."""
    preferred = [VENUE_FIELD, INVOICE_FIELD, TIME_FIELD, *MONEY_FIELDS]
    names = {r[0] for r in layouts.select(F.explode("names")).distinct().collect()}
    return [n for n in preferred if n in names] + sorted(n for n in names if n not in preferred)


def union_by_name(area: LandingArea, columns: list[str] | None = None) -> DataFrame:
    """UNION ALL of the well-formed rows of all eligible files, aligned by column name.

    No rename happens first, so ``total`` and ``amount`` stay separate columns;
    a name missing from a file's header gives null.
    """
    layouts = file_layouts(area)
    columns = header_union(layouts) if columns is None else columns
    lines = data_lines(area, layouts).where("well_formed")
    return lines.select(
        "file_id",
        "line_no",
        *[
            csv_field(F.col("fields"), F.nullif(F.array_position("names", F.lit(c)).cast("int"), F.lit(0))).alias(c)
            for c in columns
        ],
    )


def union_by_position(area: LandingArea, width: int = 4) -> DataFrame:
    """UNION ALL of the well-formed rows of ``width``-field files, aligned by position.

    Header names are ignored, as a positional union does: a file headed
    ``amount,...`` puts its amounts in the first column.
    """
    layouts = file_layouts(area).where(F.col("n_columns") == width)
    lines = data_lines(area, layouts).where("well_formed")
    return lines.select(
        "file_id", "line_no", *[csv_value(F.col("fields")[i]).alias(f"c{i + 1}") for i in range(width)]
    )


def rename_columns(area: LandingArea, renames: dict[str, str] | None = None) -> DataFrame:
    """Each eligible file's header with ``total`` renamed to ``amount`` (exact names only)."""
    renames = {"total": "amount"} if renames is None else renames

    def rename(name: F.Column) -> F.Column:
        out = name
        for old, new in renames.items():
            out = F.when(name == old, F.lit(new)).otherwise(out)
        return out

    return file_layouts(area).select(
        "file_id", "header", F.array_join(F.transform("names", rename), ",").alias("renamed")
    )


def csv_infer_schema(area: LandingArea) -> DataFrame:
    """Opt-in type inference: the type each column of each eligible file would get.

    BIGINT when every present value is an integer that fits 64 bits, else
    DOUBLE when every one is a decimal number, else TIMESTAMP when every one
    is a valid invoice time, else STRING (also for a column with no value).
    Values come from well-formed rows; null and missing tokens are absent.
    """
    layouts = file_layouts(area)
    header_fields = layouts.select(
        "file_id", F.posexplode("names").alias("pos", "column_name")
    )
    values = (
        data_lines(area, layouts)
        .where("well_formed")
        .select("file_id", F.posexplode("fields").alias("pos", "field"))
        .select("file_id", "pos", csv_value(F.col("field")).alias("value"))
        .where(F.col("value").isNotNull() & ~F.col("value").isin(*MISSING_TOKENS))
    )
    v = F.col("value")
    is_bigint = v.rlike(INTEGER_NUMBER) & v.try_cast("bigint").isNotNull()
    is_double = v.rlike(DECIMAL_NUMBER)
    is_time = parse_invoice_time(v).isNotNull()
    stats = values.groupBy("file_id", "pos").agg(
        F.count(F.lit(1)).alias("present_values"),
        F.count_if(~is_bigint).alias("not_bigint"),
        F.count_if(~is_double).alias("not_double"),
        F.count_if(~is_time).alias("not_time"),
    )
    present = F.coalesce("present_values", F.lit(0))
    inferred = (
        F.when(present == 0, "STRING")
        .when(F.col("not_bigint") == 0, "BIGINT")
        .when(F.col("not_double") == 0, "DOUBLE")
        .when(F.col("not_time") == 0, "TIMESTAMP")
        .otherwise("STRING")
    )
    return header_fields.join(stats, ["file_id", "pos"], "left").select(
        "file_id", "column_name", inferred.alias("inferred_type"), present.cast("bigint").alias("present_values")
    )

"""Worksheet exports: one row per sheet row, cells as an array of text.

Row 0 of a sheet is its header.  Headers are tiny (one row per sheet); they
are joined to the data rows (AQE broadcasts them after measuring their size
at run time) and every lookup of a column by name is an array lookup on the
row itself - no pivot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Required header names per sheet, exact text.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "products_main": ("id", "title", "asin", "link"),
    "products_test": ("id", "title", "asin", "link"),
    "site_daily": ("Day", "Revenue", "Visitors", "Orders"),
    "google_shopping": ("segments.product_item_id", "segments.date",
                        "metrics.value_per_conversion", "metrics.ctr"),
    "google_search": ("campaign.name", "segments.date", "metrics.value_per_conversion"),
    "facebook": ("Day", "Amount Spent", "Purchases", "Purchases Conversion Value"),
    "watchlist": (),
}


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
SHEET_RECORDS_SQL = """
WITH h AS (SELECT sheet, cells AS header FROM sheet_rows WHERE row_no = 0),
r AS (SELECT s.sheet, s.row_no, s.cells, h.header FROM sheet_rows s JOIN h USING (sheet) WHERE s.row_no > 0)
SELECT sheet, row_no, CAST(i - 1 AS INTEGER) AS pos, header[i] AS column_name, COALESCE(cells[i], '') AS value
FROM r, range(1, len(header) + 1) t(i)
"""

SHEET_MISSING_COLUMNS_SQL = """
WITH req(sheet, column_name) AS (VALUES
  ('products_main', 'id'), ('products_main', 'title'), ('products_main', 'asin'), ('products_main', 'link'),
  ('products_test', 'id'), ('products_test', 'title'), ('products_test', 'asin'), ('products_test', 'link'),
  ('site_daily', 'Day'), ('site_daily', 'Revenue'), ('site_daily', 'Visitors'), ('site_daily', 'Orders'),
  ('google_shopping', 'segments.product_item_id'), ('google_shopping', 'segments.date'),
  ('google_shopping', 'metrics.value_per_conversion'), ('google_shopping', 'metrics.ctr'),
  ('google_search', 'campaign.name'), ('google_search', 'segments.date'), ('google_search', 'metrics.value_per_conversion'),
  ('facebook', 'Day'), ('facebook', 'Amount Spent'), ('facebook', 'Purchases'), ('facebook', 'Purchases Conversion Value')),
h AS (SELECT sheet, cells AS header FROM sheet_rows WHERE row_no = 0)
SELECT req.sheet, req.column_name FROM req LEFT JOIN h USING (sheet)
WHERE NOT COALESCE(list_contains(h.header, req.column_name), false)
"""


def headers(sheet_rows: DataFrame) -> DataFrame:
    """One header (cells of row 0) per sheet."""
    return sheet_rows.where(F.col("row_no") == 0) \
        .groupBy("sheet").agg(F.min("cells").alias("header"))


def sheet_records(sheet_rows: DataFrame) -> DataFrame:
    """Long form: one row per (sheet, row, header position) with its cell text.

    Rows shorter than the header give ``''``; cells beyond it are ignored;
    sheets without a header row are left out.
    """
    data = sheet_rows.where(F.col("row_no") > 0)
    joined = data.join(headers(sheet_rows), "sheet", "inner")
    ex = joined.select("sheet", "row_no", "cells", F.posexplode("header").alias("pos", "column_name"))
    return ex.select(
        "sheet", "row_no", F.col("pos").cast("int").alias("pos"), "column_name",
        F.coalesce(F.try_element_at("cells", (F.col("pos") + 1).cast("int")), F.lit("")).alias("value"))


def sheet_frame(sheet_rows: DataFrame, sheet: str, names: Sequence[str] | Mapping[str, str],
                missing: str | None = "") -> DataFrame:
    """Wide form of one sheet: row_no plus one text column per header name.

    ``names`` is a list of header names or a mapping header name -> output
    column.  A name missing from the header gives ``missing`` on every row
    (``''`` by default, as a blank cell would).
    """
    mapping = dict(names) if isinstance(names, Mapping) else {n: n for n in names}
    rows = sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_no") > 0))
    joined = rows.join(headers(sheet_rows).where(F.col("sheet") == sheet), "sheet", "inner")
    cols = [F.col("row_no")]
    for name, out in mapping.items():
        idx = F.array_position("header", F.lit(name)).cast("int")
        cell = F.when(idx > 0, F.coalesce(F.try_element_at("cells", idx), F.lit(""))) \
            .otherwise(F.lit(missing).cast("string"))
        cols.append(cell.alias(out))
    return joined.select(*cols)


def sheet_missing_columns(sheet_rows: DataFrame,
                          required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """Required names that no cell of a sheet's row 0 equals.

    A sheet without a header row lacks all of its names.  The requirement
    list is a small literal table joined against the headers.
    """
    spark = sheet_rows.sparkSession
    req = spark.createDataFrame([(s, c) for s, cols in required.items() for c in cols],
                                "sheet string, column_name string")
    h = headers(sheet_rows)
    joined = req.join(h, "sheet", "left")
    present = F.coalesce(F.array_contains("header", F.col("column_name")), F.lit(False))
    return joined.where(~present).select("sheet", "column_name")

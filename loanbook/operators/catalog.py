"""Vehicle catalog: sheet uploads parsed, validated and overlaid on the synthetic defaults.

A sheet arrives as rows of ``(upload_id, source, uploaded_at, line_no, cells)``. Line 1 is the
header. The catalog is small and does not grow with the loan book, but every step is still a
lazy DataFrame plan: upload-level facts (header check, accepted count) are window aggregates
over the upload, so nothing is collected to decide what to keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.storage import settled
from loanbook.functions.parsing import parse_liquidity, parse_money, parse_ratio
from loanbook.functions.text import strip_ws

# The header a catalog sheet must start with, in order.
EXPECTED_HEADER = ("Make", "Model", "Liquidity", "LTV max", "Buyout base", "Comment")
CELL_NAMES = ("make", "model", "liquidity", "ltv", "price", "comment")
SYNTHETIC = "synthetic"
CLIENT = "client"

CATALOG_COLUMNS = (
    "make",
    "model",
    "liquidity_class",
    "ltv_max",
    "buyout_price",
    "max_loan",
    "price_source",
    "comment",
    "source_row",
    "updated_at",
)


def _cell(i: int) -> F.Column:
    """Cell ``i`` (0-based) trimmed, '' when the row is shorter."""
    return F.coalesce(strip_ws(F.get(F.col("cells"), i)), F.lit(""))


def _all_blank() -> F.Column:
    return F.forall(F.col("cells"), lambda c: F.coalesce(strip_ws(c) == "", F.lit(True)))


def header_check(sheet: DataFrame) -> DataFrame:
    """Per upload: ``header_ok`` and the header as found (first six trimmed cells, BOM dropped)."""
    # strip_ws also drops a leading byte-order mark.
    found = F.slice(F.transform(F.col("cells"), lambda c: strip_ws(c)), 1, len(EXPECTED_HEADER))
    expected = F.array(*[F.lit(h) for h in EXPECTED_HEADER])
    return sheet.where(F.col("line_no") == 1).select(
        "upload_id",
        (found == expected).alias("header_ok"),
        F.array_join(found, ", ").alias("header_found"),
    )


def parse_lines(sheet: DataFrame) -> DataFrame:
    """One row per non-blank data line: the six trimmed cells and the three parsed values."""
    lines = sheet.where((F.col("line_no") > 1) & ~_all_blank())
    cells = [_cell(i).alias(name) for i, name in enumerate(CELL_NAMES)]
    parsed = lines.select("upload_id", "source", "uploaded_at", "line_no", *cells)
    return (
        parsed.withColumn("_liq", parse_liquidity(F.col("liquidity")))
        .withColumn("_ltv", parse_ratio(F.col("ltv")))
        .withColumn("_price", parse_money(F.col("price")))
        .select(
            "*",
            F.col("_liq.value").alias("liquidity_class"),
            F.col("_liq.error").alias("liquidity_error"),
            F.col("_ltv.value").alias("ltv_max"),
            F.col("_ltv.error").alias("ltv_error"),
            F.col("_price.value").alias("buyout_price"),
            F.col("_price.error").alias("price_error"),
        )
        .drop("_liq", "_ltv", "_price")
    )


def catalog_cell_parsing(sheet: DataFrame) -> DataFrame:
    return parse_lines(sheet).select(
        "upload_id", "line_no", "liquidity_class", "liquidity_error", "ltv_max", "ltv_error",
        "buyout_price", "price_error",
    )


def validate_lines(parsed: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failing rule, NULL when accepted) and ``detail`` (the raw cell)."""
    reason = (
        F.when((F.col("make") == "") | (F.col("model") == ""), F.lit("empty_make_model"))
        .when(F.col("liquidity_error").isNotNull(), F.lit("liquidity"))
        .when(F.col("ltv_error").isNotNull(), F.lit("ltv"))
        .when(F.col("price_error").isNotNull(), F.lit("price"))
        .when(
            (F.col("liquidity_class") != "red") & (F.col("ltv_max").isNull() | F.col("buyout_price").isNull()),
            F.lit("incomplete"),
        )
    )
    detail = (
        F.when(F.col("reason") == "empty_make_model", F.concat_ws(" / ", "make", "model"))
        .when(F.col("reason") == "liquidity", F.col("liquidity"))
        .when(F.col("reason") == "ltv", F.concat(F.col("ltv_error"), F.lit(": "), F.col("ltv")))
        .when(F.col("reason") == "price", F.concat(F.col("price_error"), F.lit(": "), F.col("price")))
        .when(
            F.col("reason") == "incomplete",
            F.concat(F.lit("class "), F.col("liquidity_class"), F.lit(" needs LTV and price")),
        )
    )
    return parsed.withColumn("reason", reason).withColumn("detail", detail)


def _checked_upload(sheet: DataFrame, upload: str) -> tuple[DataFrame, DataFrame]:
    one = sheet.where(F.col("upload_id") == upload)
    return validate_lines(parse_lines(one)), header_check(one)


def catalog_rejections(sheet: DataFrame, upload: str) -> DataFrame:
    """Refused lines of one upload with line number, first broken rule and the raw cell.

    A header mismatch refuses the whole upload as one row for line 1, naming both headers.
    """
    lines, header = _checked_upload(sheet, upload)
    header_row = header.where(~F.col("header_ok")).select(
        "upload_id",
        F.lit(1).cast("bigint").alias("line_no"),
        F.lit("header").alias("reason"),
        F.concat(
            F.lit("expected: " + ", ".join(EXPECTED_HEADER) + "; found: "), F.col("header_found")
        ).alias("detail"),
    )
    ok = header.where(F.col("header_ok")).select("upload_id")
    rejected = lines.where(F.col("reason").isNotNull()).join(ok, "upload_id", "left_semi").select(
        "upload_id", "line_no", "reason", "detail"
    )
    return header_row.unionByName(rejected)


def accepted_rows(lines: DataFrame, price_source: str) -> DataFrame:
    """Accepted lines as catalog rows."""
    ltv, price = F.col("ltv_max"), F.col("buyout_price")
    return lines.where(F.col("reason").isNull()).select(
        "upload_id",
        F.col("make"),
        F.col("model"),
        "liquidity_class",
        "ltv_max",
        "buyout_price",
        F.round(ltv * price, 2).cast("decimal(18,2)").alias("max_loan"),
        F.lit(price_source).alias("price_source"),
        F.when(F.col("comment") != "", F.col("comment")).alias("comment"),
        F.col("line_no").alias("source_row"),
        F.col("uploaded_at").alias("updated_at"),
    )


def catalog_key(make: F.Column, model: F.Column) -> F.Column:
    """Overlay and lookup key: lower-case trimmed make and model."""
    return F.struct(F.lower(strip_ws(make)).alias("make"), F.lower(strip_ws(model)).alias("model"))


def merge_catalog(sheet: DataFrame, upload: str) -> DataFrame:
    """The merged catalog: synthetic defaults, overlaid by the accepted rows of ``upload``.

    The client rows count only when the upload's header matches and at least one line is
    accepted; otherwise the base stands alone. A client row replaces the whole base row of
    its key; among rows of one key the later line wins.
    """
    base_lines = validate_lines(parse_lines(sheet.where(F.col("source") == SYNTHETIC)))
    base = accepted_rows(base_lines, SYNTHETIC).withColumn("_priority", F.lit(0))
    client_lines, header = _checked_upload(sheet, upload)
    client = accepted_rows(client_lines, CLIENT).join(
        header.where(F.col("header_ok")).select("upload_id"), "upload_id", "left_semi"
    )
    client = client.withColumn("_priority", F.lit(1))
    rows = base.unionByName(client).withColumn("_key", catalog_key(F.col("make"), F.col("model")))
    winner = F.max_by(
        F.struct(*[F.col(c) for c in CATALOG_COLUMNS]),
        F.struct(F.col("_priority"), F.col("updated_at"), F.col("source_row")),
    )
    return rows.groupBy("_key").agg(winner.alias("_w")).select("_w.*")


def settle(catalog: DataFrame) -> DataFrame:
    """Materialise a merged catalog once per job.

    The catalog is small (bounded by the uploaded sheets), but its plan (cell parsing, header
    checks, overlay) is wide; jobs that look it up several times then reuse one stored copy
    instead of re-planning and re-running the parse for every lookup.
    """
    return settled(catalog)


def list_catalog(catalog: DataFrame) -> DataFrame:
    """The catalog for display: numbers as floats, ISO-8601 UTC time, ordered by make and model."""
    return catalog.select(
        "make",
        "model",
        "liquidity_class",
        F.col("ltv_max").cast("double").alias("ltv_max"),
        F.col("buyout_price").cast("double").alias("buyout_price"),
        "price_source",
        "comment",
        F.date_format(F.to_utc_timestamp(F.col("updated_at"), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(
            "updated_at"
        ),
    ).orderBy("make", "model")


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Entries in total, per liquidity class and per price source, plus a synthetic warning."""
    rows = catalog.select(
        F.inline(
            F.array(
                F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value")),
                F.struct(F.lit("class").alias("dimension"), F.col("liquidity_class").alias("value")),
                F.struct(F.lit("source").alias("dimension"), F.col("price_source").alias("value")),
            )
        )
    )
    counts = rows.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("entries"))
    warning = counts.where((F.col("dimension") == "source") & (F.col("value") == SYNTHETIC)).select(
        F.lit("synthetic_warning").alias("dimension"), F.lit(None).cast("string").alias("value"), "entries"
    )
    return counts.unionByName(warning)

"""Parsing of the daily CSV export files.

The export files arrive as text lines (one row per physical line, with its file
name and line number). Parsing stays in the JVM: one anchored regular expression
recognises a line of exactly eight CSV fields (quoted fields may hold commas and
doubled quotes), the header on line 0 of each file says which field is which,
and dates and numbers are validated by pattern before they are cast, so a bad
line is quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.joins import broadcast_if_small
from basketry.schema import PRICE, RAW_COLUMNS

# Header names of both exporter versions, mapped to our column names.
HEADER_NAMES = {
    "Invoice": "invoice",
    "InvoiceNo": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "UnitPrice": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

# The two header lines the exporters write.
CURRENT_HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
LEGACY_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# One CSV field: quoted (commas and doubled quotes inside), bare (no comma, not
# starting with a quote) or empty. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
LINE_PATTERN = "^" + ",".join([f"({_FIELD})"] * 8) + "$"

ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
FRACTION_DATE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}$"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
INTEGER = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

PARSED_COLUMNS = ["file_name", "line_no", "drop_date"] + RAW_COLUMNS
REJECT_COLUMNS = ["file_name", "line_no", "drop_date", "line", "reason"]


def _unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble its inner quotes; empty becomes null."""
    stripped = F.when(
        field.startswith('"'), F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    ).otherwise(field)
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def parse_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'M/d/yyyy H:mm' to timestamp_ntz; null when neither fits.

    A pattern test decides between them, since a cast alone would accept more. Digit groups are only extracted where the
    month comes first. Invalid values (month 13, 31 February, second 60) give null.
    """
    parts = F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)

    def part(i: int) -> Column:
        return F.element_at(parts, i).cast("int")

    us = F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0).cast("decimal(8,6)"))
    return F.when(text.rlike(ISO_DATE), text.try_cast("timestamp_ntz")).when(text.rlike(US_DATE), us)


def _header_style() -> Column:
    return (
        F.when(F.col("line") == CURRENT_HEADER, F.lit("current"))
        .when(F.col("line") == LEGACY_HEADER, F.lit("legacy"))
        .otherwise(F.lit("unknown"))
        .alias("header_style")
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """Header lines with status 'header', so that an audit also has files without data lines."""
    heads = lines.where(F.col("line_no") == 0)
    return heads.select("file_name", "line_no", "drop_date", "line", _header_style(), F.lit("header").alias("status"))


def _headers(lines: DataFrame) -> DataFrame:
    """Per file: its header style and the field position of each column (1-based)."""
    names = F.split(F.col("line"), ",")
    mapping = F.create_map(*[x for k, v in HEADER_NAMES.items() for x in (F.lit(k), F.lit(v))])
    canonical = F.transform(names, lambda n: F.coalesce(F.element_at(mapping, n), F.lit("?")))
    heads = lines.where(F.col("line_no") == 0).select("file_name", _header_style(), canonical.alias("_cols"))
    return heads.select(
        "file_name",
        "header_style",
        *[F.array_position("_cols", c).cast("int").alias(f"_pos_{c}") for c in RAW_COLUMNS],
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """Lines spread over at least the cluster's default parallelism.

    Parsing is CPU-bound regular-expression work on little data, so an input of
    a few large files (or a single row group) is shuffled round-robin first; an
    input that already has enough splits is left as it is, with no shuffle.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target)
    return lines


def classify_lines(lines: DataFrame, max_broadcast_files: int = 200_000, known_small: bool = False) -> DataFrame:
    """All data lines (line_no >= 1) with their parsed values and a status.

    status is 'empty', 'parsed', or the reject reason: 'field_count', 'bad_date'
    or 'bad_number'. The header table has one row per file; it is broadcast
    after a size check, or directly when the caller knows the input is small (a
    micro-batch of a few files, which is then also parsed where it lies).
    """
    if not known_small:
        lines = spread_lines(lines)
    heads = _headers(lines)
    heads = F.broadcast(heads) if known_small else broadcast_if_small(heads, max_broadcast_files)
    data = lines.where(F.col("line_no") >= 1).join(heads, "file_name", "left")
    well_formed = F.col("line").rlike(LINE_PATTERN)
    # the leading comma lets every field, an empty first one too, follow a comma
    split = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(f",({_FIELD})"), F.lit(1))
    data = data.select(
        "file_name", "line_no", "drop_date", "line", "header_style",
        *[f"_pos_{c}" for c in RAW_COLUMNS],
        F.when(well_formed, F.transform(split, _unquote)).alias("_fields"),
    )
    data = data.select(
        "file_name", "line_no", "drop_date", "line", "header_style",
        F.col("_fields").isNotNull().alias("_ok"),
        *[F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}")).alias(f"_t_{c}") for c in RAW_COLUMNS],
    )
    data = data.select(
        "*",
        parse_timestamp(F.col("_t_invoice_date")).alias("_ts"),
        F.when(F.col("_t_quantity").rlike(INTEGER), F.expr("try_cast(_t_quantity AS bigint)")).alias("_qty"),
        F.when(F.col("_t_price").rlike(DECIMAL), F.expr(f"try_cast(_t_price AS {PRICE.simpleString()})")).alias("_price"),
        F.when(
            F.col("_t_customer_id").rlike(DECIMAL),
            F.expr("try_cast(try_cast(_t_customer_id AS decimal(38,6)) AS bigint)"),
        ).alias("_cust"),
    )
    numbers_ok = (
        F.col("_qty").isNotNull()
        & F.col("_price").isNotNull()
        & (F.col("_t_customer_id").isNull() | F.col("_cust").isNotNull())
    )
    status = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(~F.col("_ok"), F.lit("field_count"))
        .when(F.col("_ts").isNull(), F.lit("bad_date"))
        .when(~numbers_ok, F.lit("bad_number"))
        .otherwise(F.lit("parsed"))
    )
    return data.select(
        "file_name",
        "line_no",
        "drop_date",
        "line",
        "header_style",
        status.alias("status"),
        F.col("_t_invoice").alias("invoice"),
        F.col("_t_stock_code").alias("stock_code"),
        F.col("_t_description").alias("description"),
        F.col("_qty").alias("quantity"),
        F.col("_ts").alias("invoice_date"),
        F.col("_price").alias("price"),
        F.col("_cust").alias("customer_id"),
        F.col("_t_country").alias("country"),
    )


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Typed invoice lines of the lines that parse, with file, line number and drop date."""
    return classified.where(F.col("status") == "parsed").select(*PARSED_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: non-empty lines that do not parse, with the reason."""
    return classified.where(~F.col("status").isin("parsed", "empty")).select(
        "file_name", "line_no", "drop_date", "line", F.col("status").alias("reason")
    )


@contextmanager
def classified_once(lines: DataFrame, known_small: bool = False) -> Iterator[DataFrame]:
    """Classified lines, computed once for several consumers and released on exit.

    A filter on the status would otherwise be pushed below the parsing
    projections with their expressions inlined, so each consumer would parse
    every line twice. The cache is rebuilt from lineage if an executor is lost.
    """
    classified = classify_lines(lines, known_small=known_small).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield classified
    finally:
        classified.unpersist()


def read_export_lines(lines: DataFrame, known_small: bool = False) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, rejected lines) of export files given as text lines."""
    classified = classify_lines(lines, known_small=known_small)
    return parsed_lines(classified), rejected_lines(classified)


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: header style, line counts by outcome, late lines and date range."""
    parsed = F.col("status") == "parsed"
    late = parsed & (F.to_date("invoice_date") < F.col("drop_date"))
    return classified.groupBy("file_name").agg(
        F.first("drop_date", ignorenulls=True).alias("drop_date"),
        F.first("header_style", ignorenulls=True).alias("header_style"),
        F.count_if(F.col("status") != "header").cast("bigint").alias("data_lines"),
        F.count_if(F.col("status") == "empty").cast("bigint").alias("empty_lines"),
        F.count_if(parsed).cast("bigint").alias("parsed"),
        F.count_if(~F.col("status").isin("parsed", "empty", "header")).cast("bigint").alias("rejected"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.min(F.when(parsed, F.col("invoice_date"))).alias("min_invoice_date"),
        F.max(F.when(parsed, F.col("invoice_date"))).alias("max_invoice_date"),
    )


def _typed(name: str, text: Column, value: Column) -> Column:
    """``value``, or an error where there is text that it can't be read from."""
    problem = F.concat(F.lit(f"{name} can't be read: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem)).otherwise(value).alias(name)


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Typed invoice lines of all headered CSV files below ``path``.

    Both header styles have the same columns in the same order, so a file is read by position and its
    header is left out. Quoted fields may hold commas, doubled quotes and line breaks; an empty field is
    null. A file under any other header, or a value of the wrong type, stops the job with a message.
    """
    names = [HEADER_NAMES[name] for name in CURRENT_HEADER.split(",")]
    lines = spark.read.csv(
        path, schema=", ".join(f"{name} string" for name in names), header=False, multiLine=True, quote='"', escape='"',
        lineSep="\n", nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        maxCharsPerColumn=-1, mode="FAILFAST", recursiveFileLookup=True,
    ).select(*[F.when(F.col(name) != "", F.col(name)).alias(name) for name in names])
    headers = [F.array(*names) == F.split(F.lit(header), ",") for header in (CURRENT_HEADER, LEGACY_HEADER)]
    date = F.col("invoice_date")
    exact = F.when(date.rlike(FRACTION_DATE), date.try_cast("timestamp_ntz"))
    typed = {
        "quantity": F.col("quantity").try_cast("bigint"),
        "invoice_date": F.coalesce(parse_timestamp(date), exact),
        "price": F.col("price").try_cast("decimal(18,4)"),
        "customer_id": F.regexp_replace("customer_id", r"\.0+$", "").try_cast("bigint"),
    }
    return lines.where(~(headers[0] | headers[1])).select(
        *[_typed(name, F.col(name), typed[name]) if name in typed else F.col(name) for name in RAW_COLUMNS]
    )

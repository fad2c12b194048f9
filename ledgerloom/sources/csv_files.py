"""Reading a folder of CSV sales files into the two inbox tables.

The jobs take the inbox as ``inbox_files`` (one row per file, with its header
line) and ``raw_sales`` (one row per data line, its fields bound to the sales
columns by the file's own header).  ``read_csv_inbox`` builds both from the
files themselves with Spark's file sources:

- the listing comes from the ``binaryFile`` source with only file metadata
  selected, so no content is read.  Zero-byte files yield no row in any file
  source, so they are taken from the source's file index (``inputFiles``)
  and only their modification times are looked up;
- lines come from the ``text`` source, which hands over each line's raw bytes.
  A file with any byte sequence that is not UTF-8 is undecodable: its header
  is null and it yields no lines;
- physical line numbers are the line's position within its split plus the
  number of lines in the file's earlier splits.  Positions come from
  ``monotonically_increasing_id`` taken directly on the scan, where it counts
  rows in scan order.  Only a table of one row per split is windowed, so a
  very large file costs no single-task sort.

Fields are separated by commas outside double quotes; a quoted field loses its
quotes and a doubled quote inside becomes one.  Data fields bind to the
normalised header names by position: a column the header lacks is null, as is
an empty field or a field past the end of a short line.  Blank lines are
skipped but still counted.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote as unquote_uri
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.naming import normalized_header
from ledgerloom.schemas import SALES_COLUMNS
from ledgerloom.sources.tables import conform

# A comma followed by an even number of double quotes up to the end of the
# line lies outside quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def unquote(field: Column) -> Column:
    """A field without its surrounding double quotes; doubled quotes inside become one."""
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _scan_lines(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Every physical line of the matching files with its file name and line number."""
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .text(folder)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("_text"),
        )
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_pos").alias("_first"),
        F.count(F.lit(1)).alias("_n"),
        F.bool_and(F.is_valid_utf8("_text")).alias("_valid"),
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("file_name")
    splits = splits.select(
        "file_name",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.bool_and("_valid").over(whole_file).alias("_valid"),
    )
    return raw.join(splits, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "_text",
        "_valid",
    )


def _listing(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """file_name, size_bytes and arrived_at of every matching file, empty ones included."""
    src = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    sized = src.select(
        "path",
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
    )
    every = spark.createDataFrame(
        [(p, posixpath.basename(unquote_uri(urlparse(p).path))) for p in src.inputFiles()],
        "path string, file_name string",
    )
    empty = every.join(sized.select("file_name"), "file_name", "left_anti").collect()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tz = spark.conf.get("spark.sql.session.timeZone")
    rows = []
    for r in empty:
        path = jvm.org.apache.hadoop.fs.Path(r["path"])
        millis = path.getFileSystem(conf).getFileStatus(path).getModificationTime()
        rows.append((r["file_name"], 0, millis))
    found = spark.createDataFrame(rows, "file_name string, size_bytes bigint, millis bigint").select(
        "file_name",
        "size_bytes",
        F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_millis("millis").cast("timestamp_ntz")).alias("arrived_at"),
    )
    return sized.drop("path").unionByName(found)


def read_csv_inbox(spark: SparkSession, folder: str, glob: str = "*") -> tuple[DataFrame, DataFrame]:
    """``(inbox_files, raw_sales)`` of the files in ``folder`` matching ``glob``.

    The folder is not searched recursively.  ``arrived_at`` is the file's
    modification time in the session time zone.
    """
    listing = _listing(spark, folder, glob)
    lines = _scan_lines(spark, folder, glob)
    first = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.when(F.col("_valid"), F.col("_text").cast("string")).alias("header"),
        F.substring(F.col("_text").cast("binary"), 1, 16).alias("first_bytes"),
    )
    inbox_files = listing.join(first, "file_name", "left").withColumn(
        "first_bytes", F.coalesce(F.col("first_bytes"), F.lit(bytearray()))
    )

    names = first.where(F.col("header").isNotNull()).select("file_name", normalized_header(F.col("header")).alias("_names"))
    data = (
        lines.where(F.col("_valid") & (F.col("line_no") > 1) & (F.col("_text") != ""))
        .select("file_name", "line_no", F.split(F.col("_text").cast("string"), FIELD_SEPARATOR, -1).alias("_fields"))
        .join(names, "file_name")
    )
    bound = []
    for c in SALES_COLUMNS:
        at = F.array_position(F.col("_names"), c).cast("int")
        value = unquote(F.try_element_at(F.col("_fields"), F.when(at > 0, at)))
        bound.append(F.when(value != "", value).alias(c))
    raw_sales = data.select("file_name", "line_no", *bound, F.size("_fields").cast("int").alias("field_count"))
    return conform(inbox_files, schemas.INBOX_FILES), conform(raw_sales, schemas.RAW_SALES)

"""Order files: one headed CSV text per order, as found in the order directory.

Each file is one row (``file_name``, ``content``). An order file is normally small, so it is
parsed with per-row array expressions (split, filter, transform, exists): files are
validated in parallel with no shuffle, and only well-formed files are exploded into lines.
A file longer than ``LARGE_FILE_CHARS`` would keep all its lines in one task that way, so
such files are exploded first and their lines numbered, validated and aggregated across
tasks (``parse_large_order_files``); ``parse_orders`` routes each file to one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dataclasses import dataclass

from rainledger.functions.ranking import DEFAULT_BLOCK, running_total_before
from rainledger.functions.scalars import INTEGER_PATTERN, drop_last_chars
from rainledger.session import cut_lineage

# Header names an order file must carry, each once, in any order (case and spacing count).
HEADER_FIELDS = ("categoryID", "productID", "amount")
# Length of the extension dropped from a file name to give its transaction id (".csv").
EXTENSION_LENGTH = 4

# Files longer than this (in characters) are parsed line by line across tasks.
LARGE_FILE_CHARS = 1_000_000

PROBLEM_EMPTY = "empty"
PROBLEM_BAD_HEADER = "bad_header"
PROBLEM_BAD_LINE = "bad_line"


def transaction_id_of(file_name: Column) -> Column:
    """Transaction id: the file name without its last four characters, whatever they are."""
    return drop_last_chars(file_name, EXTENSION_LENGTH)


def _file_name_and_bytes(pair):
    path, data = pair
    return path.rsplit("/", 1)[-1], bytes(data)


def read_order_directory(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of an order directory (``path`` may be a glob): ``file_name`` and
    ``content`` (UTF-8 text, invalid bytes replaced by U+FFFD).

    Spark's file sources skip empty files and URL-encode names, so the directory is read
    with ``binaryFiles``, which keeps every file, empty ones included, under its own name;
    an empty or header-only file still gets an outcome. Files are split across tasks like
    any file listing, and decoding runs in the JVM.
    """
    pairs = spark.sparkContext.binaryFiles(path).map(_file_name_and_bytes)
    files = spark.createDataFrame(pairs, "file_name string, raw binary")
    return files.select("file_name", F.make_valid_utf8(F.col("raw").cast("string")).alias("content"))


def _field_ok(field: Column) -> Column:
    trimmed = F.trim(field)
    return trimmed.rlike(INTEGER_PATTERN) & trimmed.try_cast("bigint").isNotNull()


def _line_ok(line: Column) -> Column:
    fields = F.split(line, ",", -1)
    return (F.size(fields) == 3) & F.forall(fields, _field_ok)


def parse_order_files(files: DataFrame) -> DataFrame:
    """One row per file: its id, the first problem (null if well-formed), the 1-based
    position of the first bad data line, the header's column positions and the data lines.

    One leading byte-order mark is dropped; lines end at LF with an optional CR; blank
    lines are ignored. The first remaining line is the header.
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.regexp_replace(line, "\r$", ""))
    nonblank = F.filter(lines, lambda line: ~line.rlike("^[ \t]*$"))
    staged = files.select(
        "file_name",
        transaction_id_of(F.col("file_name")).alias("transaction_id"),
        nonblank.alias("lines"),
    )
    header_ok, positions = _header_checks(F.col("header"))
    problem = (F.when(F.size(F.col("lines")) == 0, F.lit(PROBLEM_EMPTY))
               .when(~header_ok, F.lit(PROBLEM_BAD_HEADER))
               .when(F.col("first_bad") > 0, F.lit(PROBLEM_BAD_LINE)))
    # Each step is a column of its own, so that Spark works it out once however often it is used.
    checked = (staged
               .withColumns({"header": F.split(F.try_element_at(F.col("lines"), F.lit(1)), ",", -1),
                             "data": F.slice(F.col("lines"), 2, F.greatest(F.size(F.col("lines")) - 1, F.lit(0)))})
               .withColumn("first_bad", F.array_position(F.transform(F.col("data"), _line_ok), False).cast("int"))
               .withColumn("problem", problem))
    return checked.select(
        "file_name", "transaction_id", "problem",
        F.when(F.col("problem") == PROBLEM_BAD_LINE, F.col("first_bad")).alias("bad_line_no"),
        *positions,
        F.when(F.col("problem").isNull(), F.col("data")).alias("data_lines"),
    )


def order_lines(parsed: DataFrame) -> DataFrame:
    """One row per data line of a well-formed file, fields taken by header name.

    ``line_no`` is the 1-based position among the file's non-blank data lines; repeated
    lines stay repeated.
    """
    good = parsed.where(F.col("problem").isNull())
    exploded = good.select("file_name", "transaction_id", "pos_categoryID", "pos_productID", "pos_amount",
                           F.posexplode("data_lines").alias("pos", "line"))
    return exploded.select(
        "file_name", "transaction_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        *_fields_by_header(F.col("line")))


def malformed_order_files(parsed: DataFrame) -> DataFrame:
    """Files that cannot be read as orders, with the first problem and its data line."""
    return (parsed.where(F.col("problem").isNotNull())
            .select("file_name", "transaction_id", "problem", F.col("bad_line_no").alias("line_no")))


def file_status(parsed: DataFrame) -> DataFrame:
    """Per file of ``parse_order_files`` output: id, problem, first bad line, and its number
    of data lines (0 when malformed)."""
    return parsed.select("file_name", "transaction_id", "problem", "bad_line_no",
                         F.coalesce(F.size("data_lines"), F.lit(0)).cast("bigint").alias("line_count"))


def order_index(status: DataFrame) -> DataFrame:
    """One row per file: id, ``order_key`` (the file name, which sets processing order),
    whether it is malformed, and its number of data lines (0 when malformed)."""
    return status.select(
        "transaction_id", F.col("file_name").alias("order_key"),
        F.col("problem").isNotNull().alias("malformed"), "line_count")


def _header_checks(header: Column):
    expected = F.array(*[F.lit(name) for name in sorted(HEADER_FIELDS)])
    ok = (F.size(header) == len(HEADER_FIELDS)) & (F.array_sort(header) == expected)
    positions = [F.array_position(header, name).cast("int").alias(f"pos_{name}") for name in HEADER_FIELDS]
    return ok, positions


def _fields_by_header(line: Column) -> list[Column]:
    fields = F.split(line, ",", -1)
    return [F.trim(F.try_element_at(fields, F.col(f"pos_{name}"))).cast("bigint").alias(alias)
            for name, alias in zip(HEADER_FIELDS, ("category_id", "product_id", "amount"))]


def parse_large_order_files(files: DataFrame, block: int = DEFAULT_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Per-file status and order lines, like ``parse_order_files`` with ``order_lines``, for
    files too long to parse as one array each.

    Lines are exploded first; a line's position among non-blank lines is a running count
    per file (cut into blocks, so one file's lines are numbered across many tasks); the
    per-file results are aggregated with a map-side combine, and the per-file table (one
    row per file) is joined back to the lines.
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    raw = files.select("file_name", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    lines = raw.select("file_name", (F.col("pos") + 1).alias("rank"),
                       F.regexp_replace(F.col("line"), "\r$", "").alias("line"))
    lines = lines.withColumn("nonblank", (~F.col("line").rlike("^[ \t]*$")).cast("int"))
    counted = running_total_before(lines, ["file_name"], "rank", "nonblank", "nonblank_before", block)
    numbered = counted.where(F.col("nonblank") == 1).withColumn("index", F.col("nonblank_before") + 1)
    header = numbered.where(F.col("index") == 1).select("file_name", F.split(F.col("line"), ",", -1).alias("header"))
    data = numbered.where(F.col("index") >= 2).select(
        "file_name", (F.col("index") - 1).cast("int").alias("line_no"), "line", _line_ok(F.col("line")).alias("ok"))
    stats = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.min(F.when(~F.col("ok"), F.col("line_no"))).cast("int").alias("first_bad"))
    per_file = (files.select("file_name", transaction_id_of(F.col("file_name")).alias("transaction_id"))
                .join(header, "file_name", "left").join(stats, "file_name", "left"))
    header_ok, positions = _header_checks(F.col("header"))
    problem = (F.when(F.col("header").isNull(), F.lit(PROBLEM_EMPTY))
               .when(~header_ok, F.lit(PROBLEM_BAD_HEADER))
               .when(F.col("first_bad").isNotNull(), F.lit(PROBLEM_BAD_LINE)))
    status = per_file.select(
        "file_name", "transaction_id", problem.alias("problem"),
        F.when(problem == PROBLEM_BAD_LINE, F.col("first_bad")).alias("bad_line_no"),
        F.when(problem.isNull(), F.coalesce(F.col("data_lines"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("line_count"),
        *positions)
    # One row per large well-formed file: AQE broadcasts it from its measured size, and
    # splits the partitions of a huge file's lines if it cannot.
    good = (status.where(F.col("problem").isNull())
            .select("file_name", "transaction_id", *[f"pos_{n}" for n in HEADER_FIELDS]))
    order_rows = data.join(good, "file_name", "inner").select(
        "file_name", "transaction_id", "line_no", *_fields_by_header(F.col("line")))
    return status.drop(*[f"pos_{n}" for n in HEADER_FIELDS]), order_rows


@dataclass
class ParsedOrders:
    """``status``: one row per file (file_name, transaction_id, problem, bad_line_no,
    line_count); ``lines``: one row per data line of a well-formed file."""

    status: DataFrame
    lines: DataFrame


def parse_orders(files: DataFrame, large_file_chars: int = LARGE_FILE_CHARS,
                 block: int = DEFAULT_BLOCK) -> ParsedOrders:
    """Parse every order file: per-row arrays for ordinary files, line by line across
    tasks for files longer than ``large_file_chars`` characters.

    Ordinary files are parsed once, for status and lines alike. They are first dealt out by name,
    since a table of many short files may be stored in few pieces and would keep few tasks busy.
    """
    length = F.char_length(F.col("content"))
    small = cut_lineage(parse_order_files(files.where(length <= large_file_chars).repartition("file_name")))
    large_status, large_lines = parse_large_order_files(files.where(length > large_file_chars), block)
    return ParsedOrders(file_status(small).unionByName(large_status),
                        order_lines(small).unionByName(large_lines))

"""CSV transaction extracts: from lines to six text fields, malformed lines set aside.

Every extract starts with the header
``transaction_id,account_id,transaction_date,amount,transaction_type,branch_id``. Parsing
rules:

* line 1 (the header) and blank lines are skipped; a trailing carriage return is removed first;
* fields split on commas outside double quotes, and surrounding quotes are removed;
* an empty field or one of the missing-value tokens becomes NULL;
* a line with exactly six fields is well formed; any other line is kept with ``corrupt`` true
  and all six fields NULL, so it can be quarantined with its file and line number.

Splitting is a JVM expression (a plain comma split, or a linear quote-aware tokenizer only for
lines that contain a quote), so parsing runs inside generated code. Lines can come from files
(``read_csv_lines``) or from an already staged table of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.contracts import TRANSACTION_FIELDS
from starledger.functions.values import null_tokens
from starledger.sources.paths import folder_path, literal_path, relative_name

# One field per match over the line with a comma put in front: the comma, then any run of quoted
# parts and other characters. Every match consumes its comma, so empty fields are found without
# zero-length matches; the possessive repeat never goes back, so matching is linear in the line
# length. A quote that is never closed reaches to the end of the line.
_FIELD = r',((?:[^,"]+|"[^"]*"?)*+)'

# A field in quotes, and what stands between them.
_QUOTED = r'(?s)\A"(.*)"\z'

SCAN_COLUMNS = ["file_name", "line_no", "corrupt", *TRANSACTION_FIELDS]


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) -> one row per data line with six text fields.

    Other input columns are carried along unchanged.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_FIELD), 1)
    parts = F.when(F.instr("_text", '"') == 0, F.split(F.col("_text"), ",", -1)).otherwise(
        F.transform(quoted, lambda field: F.regexp_replace(field, _QUOTED, "$1"))
    )
    staged = (
        lines.where(F.col("line_no") > 1)
        .withColumn("_text", text)
        .where(F.col("_text") != "")
        .withColumn("_parts", parts)
        .withColumn("corrupt", F.size("_parts") != len(TRANSACTION_FIELDS))
    )
    keep = [c for c in lines.columns if c not in ("file_name", "line_no", "line")]
    fields = [
        F.when(~F.col("corrupt"), null_tokens(F.get(F.col("_parts"), i))).alias(name)
        for i, name in enumerate(TRANSACTION_FIELDS)
    ]
    return staged.select("file_name", "line_no", "corrupt", *fields, *keep)


def read_csv_lines(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """Read every ``*.csv`` file under ``folder`` as (file_name, line_no, line).

    ``files`` names the paths to read when not all are wanted. ``file_name`` is the path relative
    to ``folder``. Files are split like any text input; the
    line number of each line is its index inside its file split plus the line count of the
    file's earlier splits, worked out from one small per-split table, so large files keep
    their parallelism and no file is funnelled through a single task.
    """
    prefix = folder_path(spark, folder)
    paths = [folder] if files is None else [literal_path(f) for f in files]
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per file split, so the table is as small as the list of tasks of the scan.
    return raw.join(F.broadcast(blocks), ["_path", "_block"]).select(
        relative_name(F.col("_path"), prefix).alias("file_name"),
        (F.col("_seq") - F.col("_first") + F.col("_offset") + 1).cast("int").alias("line_no"),
        "line",
    )


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV extracts into the parsed, quarantine-tagged rows."""
    return parse_csv_lines(read_csv_lines(spark, folder))

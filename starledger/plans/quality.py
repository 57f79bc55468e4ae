"""Data-quality audits over the sources and the star.

Each audit is a full count, not a sample: every rule is a ``count_if`` inside one aggregation
per table, so a table is scanned once however many rules it has, and the results are stacked
into a few labelled rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger import contracts as C
from starledger.functions.dates import TYPED, parse_rule, parse_timestamp
from starledger.functions.values import is_plain_number, null_tokens, text_to_money, to_whole_number
from starledger.operators.keys import orphans
from starledger.operators.union import SOURCE_RANK
from starledger.plans.fact import DEDUP_ORDER, MAX_TYPE_LENGTH, read_values
from starledger.sources.csv_extract import parse_csv_lines
from starledger.sources.landing import TransactionExtracts

# Columns whose NULLs the null audit watches, per warehouse table.
WATCHED_NULLS = {
    "DimBranch": ["BranchName"],
    "DimAccount": ["AccountType", "Status"],
    "DimCustomer": ["CustomerName", "Email"],
    "FactTransaction": ["Amount", "TransactionType"],
}

# What each source says about a transaction's amount, in the order of the sources' ranks.
CONFLICT_COLUMNS = ["WorkbookAmount", "CsvAmount", "DatabaseAmount"]

# Casing rules of the customer dimension: five upper-case columns, lower-case email.
CASE_RULES = [
    ("CustomerName", "upper"),
    ("Address", "upper"),
    ("CityName", "upper"),
    ("StateName", "upper"),
    ("Gender", "upper"),
    ("Email", "lower"),
]


def _stack(one_row: DataFrame, labels: list[tuple], value_cols: list[str], out: str) -> DataFrame:
    """Turn a one-row aggregate into one row per label.

    ``labels`` are tuples of literal strings; ``value_cols`` the matching aggregate columns.
    """
    parts = []
    for label, col in zip(labels, value_cols):
        parts.append(", ".join(f"'{v}'" for v in label) + f", `{col}`")
    width = len(labels[0])
    names = [f"_l{i}" for i in range(width)]
    return one_row.selectExpr(
        f"stack({len(labels)}, {', '.join(parts)}) as ({', '.join(names)}, {out})"
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """TableName, TotalRecords for each table, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("TotalRecords")).select(
            F.lit(name).alias("TableName"), "TotalRecords"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, parts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """TableName, RecordCount, NullNames: rows with any watched column NULL (counted once)."""
    parts = []
    for name, df in tables.items():
        watched = WATCHED_NULLS[name]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in watched])
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("RecordCount"), F.count_if(any_null).alias("NullNames")
            ).select(F.lit(name).alias("TableName"), "RecordCount", "NullNames")
        )
    return reduce(DataFrame.union, parts)


def case_conformance(dim_customer: DataFrame) -> DataFrame:
    """ColumnName, Rule, Violations: non-NULL values that differ from their own upper-cased
    (or lower-cased) form."""
    aggs = []
    for col, rule in CASE_RULES:
        fn = F.upper if rule == "upper" else F.lower
        aggs.append(F.count_if(F.col(col) != fn(F.col(col))).alias(col))
    counts = dim_customer.agg(*aggs)
    stacked = _stack(counts, CASE_RULES, [c for c, _ in CASE_RULES], "Violations")
    return stacked.select(
        F.col("_l0").alias("ColumnName"), F.col("_l1").alias("Rule"), "Violations"
    )


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.LongType):
        return "bigint"
    if isinstance(dt, T.IntegerType):
        return "int"
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, T.DecimalType):
        return f"decimal({dt.precision},{dt.scale})"
    if isinstance(dt, T.DateType):
        return "date"
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp_ntz"
    return dt.simpleString()


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per warehouse column: declared position, type, length limit and nullability, with the
    data's NULL count and longest text. One aggregation per table."""
    parts = []
    for name, df in tables.items():
        contract = C.WAREHOUSE[name]
        aggs, entries = [], []
        for i, field in enumerate(contract.schema.fields, start=1):
            c = field.name
            is_text = isinstance(field.dataType, T.StringType)
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            aggs.append(
                (F.max(F.length(c)) if is_text else F.lit(None)).cast("int").alias(f"m_{c}")
            )
            limit = contract.lengths.get(c)
            entries.append(
                F.struct(
                    F.lit(name).alias("TableName"),
                    F.lit(i).alias("Ordinal"),
                    F.lit(c).alias("ColumnName"),
                    F.lit(_type_name(field.dataType)).alias("DataType"),
                    F.lit(limit).cast("int").alias("Length"),
                    F.lit(c not in contract.key[:1]).alias("Nullable"),
                    F.col(f"n_{c}").cast("bigint").alias("NullCount"),
                    F.col(f"m_{c}").alias("MaxLength"),
                )
            )
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    return reduce(DataFrame.union, parts)


def duplicate_keys(extracted: DataFrame) -> DataFrame:
    """TransactionID, DuplicateCount for IDs carried by more than one extracted row."""
    ids = extracted.select(to_whole_number(F.col("transaction_id")).alias("TransactionID"))
    return (
        ids.where(F.col("TransactionID").isNotNull())
        .groupBy("TransactionID")
        .agg(F.count(F.lit(1)).alias("DuplicateCount"))
        .where(F.col("DuplicateCount") > 1)
    )


def orphan_report(transformed: DataFrame, dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Issue, AccountID: transactions whose account is unknown, then accounts whose customer
    is NULL or unknown (the customer ID goes in the AccountID column). Repeats kept."""
    missing_accounts = orphans(transformed, "AccountID", dim_account, "AccountID").select(
        F.lit("Missing AccountID").alias("Issue"), F.col("AccountID").cast("bigint")
    )
    missing_customers = orphans(dim_account, "CustomerID", dim_customer, "CustomerID").select(
        F.lit("Missing CustomerID").alias("Issue"), F.col("CustomerID").cast("bigint").alias("AccountID")
    )
    return missing_accounts.union(missing_customers)


def date_formats(extracted_typed: DataFrame) -> DataFrame:
    """Source, Format, RowCount, SampleRaw, SampleParsed over well-formed extracted rows.

    Format names the rule that decided each date; the sample is the smallest raw text of the
    group and its parsed value.
    """
    text = null_tokens(F.col("transaction_date"))
    rows = extracted_typed.where(~F.col("corrupt")).select(
        "source",
        F.when(F.col("typed_date").isNotNull(), F.lit(TYPED))
        .otherwise(parse_rule(text))
        .alias("Format"),
        F.when(F.col("typed_date").isNotNull(), F.date_format("typed_date", "yyyy-MM-dd HH:mm:ss"))
        .otherwise(text)
        .alias("_raw"),
        F.coalesce(F.col("typed_date"), parse_timestamp(text)).alias("_parsed"),
    )
    grouped = rows.groupBy(F.col("source").alias("Source"), "Format").agg(
        F.count(F.lit(1)).alias("RowCount"),
        F.min("_raw").alias("SampleRaw"),
        F.min_by("_parsed", "_raw").alias("SampleParsed"),
    )
    return grouped.select(
        "Source",
        "Format",
        "RowCount",
        F.when(F.col("Format") != "missing", F.col("SampleRaw")).alias("SampleRaw"),
        F.when(F.col("Format") != "missing", F.col("SampleParsed")).alias("SampleParsed"),
    )


CONSTRAINT_RULES = [
    ("not_null", "TransactionID"),
    ("unique", "TransactionID"),
    ("not_integer", "AccountID"),
    ("not_integer", "BranchID"),
    ("not_numeric", "Amount"),
    ("overflow", "Amount"),
    ("max_length", "TransactionType"),
]


def constraint_violations(extracted: DataFrame) -> DataFrame:
    """Rule, ColumnName, Violations: extracted rows the typed fact table would refuse.

    One grouping by transaction ID carries the counters of every rule, so the extracts are read once.
    """
    rows = read_values(extracted.where(~F.col("corrupt")))
    acct = null_tokens(F.col("account_id"))
    branch = null_tokens(F.col("branch_id"))
    amount = null_tokens(F.col("amount_text"))
    no_id = F.col("TransactionID").isNull()
    per_id = rows.groupBy("TransactionID").agg(
        F.count("*").alias("_rows"),
        F.count_if(acct.isNotNull() & F.col("AccountID").isNull()).alias("not_integer_acct"),
        F.count_if(branch.isNotNull() & F.col("BranchID").isNull()).alias("not_integer_branch"),
        F.count_if(amount.isNotNull() & ~is_plain_number(amount)).alias("not_numeric_amount"),
        F.count_if(is_plain_number(amount) & F.col("Amount").isNull()).alias("overflow_amount"),
        F.count_if(F.length("TransactionType") > MAX_TYPE_LENGTH).alias("long_type"),
    )
    violations = {
        "not_null_id": F.when(no_id, F.col("_rows")),
        "unique_id": F.when(~no_id, F.col("_rows") - 1),
    } | {name: F.col(name) for name in per_id.columns[2:]}
    counts = per_id.agg(
        *[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in violations.items()]
    )
    stacked = _stack(counts, CONSTRAINT_RULES, list(violations), "Violations")
    return stacked.select(
        F.col("_l0").alias("Rule"), F.col("_l1").alias("ColumnName"), "Violations"
    )


def source_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for each source table (all rows, repeats and blanks included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, parts)


def _extract_day(file_name) -> F.Column:
    """The day a file was extracted, by its name: a date, or the week of a year; else NULL."""
    day = F.regexp_extract(file_name, r"transaction_(\d{8})_", 1)
    year = F.regexp_extract(file_name, r"transaksi_(\d{4})_w\d\d_", 1)
    week = F.regexp_extract(file_name, r"transaksi_\d{4}_w(\d\d)_", 1)
    new_year = F.try_to_timestamp(F.concat(year, F.lit("0101")), F.lit("yyyyMMdd")).cast("date")
    return F.coalesce(
        F.try_to_timestamp(day, F.lit("yyyyMMdd")).cast("date"),
        F.date_add(new_year, (7 * week.try_cast("int")).cast("int")),
    )


def late_rows(extracts: TransactionExtracts) -> DataFrame:
    """Source, DelayDays, RowCount: rows by the days from transaction to extract.

    Every workbook row and well-formed CSV line counts, loaded or not. Rows without a date, from
    files without one, or extracted on the day itself are left out.
    """
    csv = parse_csv_lines(extracts.csv_lines).where(~F.col("corrupt"))
    rows = extracts.workbook.select(
        F.lit("workbook").alias("Source"), "file_name", F.to_date("transaction_date").alias("day")
    ).unionAll(
        csv.select(F.lit("csv"), "file_name", F.to_date(parse_timestamp(F.col("transaction_date"))))
    )
    delay = F.datediff(_extract_day(F.col("file_name")), "day")
    bucket = (
        F.when(delay == 1, "1").when(delay <= 7, "2-7").when(delay <= 30, "8-30").otherwise("31+")
    )
    return rows.where(delay >= 1).groupBy("Source", bucket.alias("DelayDays")).agg(
        F.count("*").alias("RowCount")
    )


def source_conflicts(keyed: DataFrame) -> DataFrame:
    """TransactionID, WorkbookAmount, CsvAmount, DatabaseAmount where sources state different amounts.

    ``keyed`` are the extracted rows with their ``TransactionID`` and ``_early`` reason. Each source
    speaks through its first copy of an ID; amounts that the fact load could not read are NULL and
    conflict with nothing.
    """
    copy = F.struct(*DEDUP_ORDER[1:], "amount")
    firsts = (
        keyed.where(F.col("_early").isNull())
        .groupBy("TransactionID")
        .agg(*[F.min(F.when(F.col("source") == s, copy)).alias(s) for s in SOURCE_RANK])
        .where(" + ".join(f"int({s} is not null)" for s in SOURCE_RANK) + " > 1")
    )
    amounts = firsts.select(
        "TransactionID",
        *[
            text_to_money(null_tokens(F.col(f"{source}.amount"))).alias(name)
            for source, name in zip(SOURCE_RANK, CONFLICT_COLUMNS)
        ],
    )
    return amounts.where(F.greatest(*CONFLICT_COLUMNS) > F.least(*CONFLICT_COLUMNS))

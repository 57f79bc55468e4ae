"""Ready-to-run jobs over a landing area: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the raw source tables (``states``, ``cities``, ``branches``,
``bank_customers``, ``accounts``, ``txn_workbook``, ``txn_csv_lines``, ``txn_db`` as Parquet).
Jobs that write (the loads and sinks) write into the warehouse of the session workspace
(``spark.starledger.workspace``, by default beside ``spark.checkpoint.dir``), one warehouse per
landing area.

The jobs fall into groups:

* **operators** on one source: projections, filters, joins, scalar functions, aggregations;
* **loads**: the dimensions, the fact (with rejects and counters), the full refresh;
* **reports**: daily totals, balances, the ledger, and their SQL table functions;
* **audits**: row counts, NULLs, duplicates, orphans, casing, column profile, date formats and
  table constraints.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import contracts as C
from starledger.functions.dates import parse_timestamp
from starledger.functions.text import (
    name_contains,
    rename_pascal_case,
    warehouse_equals,
    warehouse_in,
)
from starledger.functions.values import double_to_money, text_to_money, to_whole_number
from starledger.operators.dedup import first_copies
from starledger.operators.keys import flag_references, left_join_many, orphans
from starledger.operators.ordering import with_positions
from starledger.operators.union import DB_TIE_COLUMNS, ROW_IDENTITY, extracted_rows
from starledger.operators.union import union_sources as _union
from starledger.plans import dimensions as D
from starledger.plans import fact as FT
from starledger.plans import quality as Q
from starledger.plans import refresh as R
from starledger.plans import reports as RP
from starledger.plans.sql_functions import register_report_functions
from starledger.session import workspace
from starledger.sinks.staging import write_with_rejects
from starledger.sinks.warehouse import Warehouse
from starledger.sources.csv_extract import parse_csv_lines
from starledger.sources.landing import read_extracts, read_source

# The report range and name pattern the reports are run with.
DAILY_START = dt.date(2024, 1, 18)
DAILY_END = dt.date(2024, 1, 22)
BALANCE_NAME = "ra"
LIKE_PATTERN = "a_i"
TYPE_LIST = ["Deposit", "Withdrawal"]
PREVIEW_ROWS = 5


def warehouse_for(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that loads from ``root`` write into (one per landing area)."""
    slug = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Warehouse(spark, f"{workspace(spark)}/warehouse/{slug}", database=f"dwh_{slug}")


def _src(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source(spark, root, name)


def _star(spark: SparkSession, root: str) -> R.Star:
    return R.build_star(spark, root, warehouse_for(spark, root))


def _fact_load(spark: SparkSession, root: str) -> FT.FactLoad:
    """The stored fact, loaded first only if the landing area has changed since the last load."""
    return R.current_fact(spark, root, warehouse_for(spark, root))


# ---------------------------------------------------------------------------------------------
# Projections, renames, filters
# ---------------------------------------------------------------------------------------------


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Branch extract: BranchID, BranchName and the constant SourceTable 'branch'."""
    return _src(spark, root, "branches").select(
        F.col("branch_id").alias("BranchID"),
        F.col("branch_name").alias("BranchName"),
        F.lit("branch").alias("SourceTable"),
    )


def rename_pascal_case_columns(spark: SparkSession, root: str) -> DataFrame:
    """Customer source with every column renamed to PascalCase by name (``id`` -> ``ID``)."""
    return rename_pascal_case(_src(spark, root, "bank_customers"))


def _db_with_parsed_dates(spark: SparkSession, root: str) -> DataFrame:
    db = _src(spark, root, "txn_db")
    return db.withColumn("transaction_date", parse_timestamp(F.col("transaction_date")))


def replace_column(spark: SparkSession, root: str) -> DataFrame:
    """Database transactions with the date text replaced in place by its parsed value."""
    return _db_with_parsed_dates(spark, root)


def drop_invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    """Database transactions whose date parses; everything else kept as is."""
    return _db_with_parsed_dates(spark, root).na.drop(subset=["transaction_date"])


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Database transactions dated on a day of the report range (both days whole)."""
    lo = dt.datetime.combine(DAILY_START, dt.time())
    hi = dt.datetime.combine(DAILY_END + dt.timedelta(days=1), dt.time())
    rows = drop_invalid_dates(spark, root)
    if DAILY_END < DAILY_START:
        return rows.where(F.lit(False))
    return rows.where(
        (F.col("transaction_date") >= F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
        & (F.col("transaction_date") < F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz"))
    )


def filter_name_like(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose name contains the pattern, ignoring case; ``_ % [..]`` are wildcards."""
    customers = _src(spark, root, "bank_customers")
    return customers.where(name_contains(F.col("customer_name"), LIKE_PATTERN)).select(
        "customer_id", "customer_name"
    )


def filter_active(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose status is 'active' ignoring case and trailing spaces."""
    accounts = _src(spark, root, "accounts")
    return accounts.where(warehouse_equals(F.col("status"), "active")).select("account_id", "status")


def filter_any_null(spark: SparkSession, root: str) -> DataFrame:
    """Customers missing a name or an email."""
    customers = _src(spark, root, "bank_customers")
    return customers.where(F.col("customer_name").isNull() | F.col("email").isNull()).select(
        "customer_id", "customer_name", "email"
    )


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Database transactions whose type is Deposit or Withdrawal (warehouse comparison)."""
    db = _src(spark, root, "txn_db")
    return db.where(warehouse_in(F.col("transaction_type"), TYPE_LIST)).select(
        "transaction_id", "transaction_type"
    )


# ---------------------------------------------------------------------------------------------
# Scalar functions
# ---------------------------------------------------------------------------------------------


def fn_upper(spark: SparkSession, root: str) -> DataFrame:
    """Customer names upper-cased by full Unicode rules (ß becomes SS), NULLs kept."""
    return _src(spark, root, "bank_customers").select(
        "customer_id", F.upper("customer_name").alias("NameUpper")
    )


def fn_concat(spark: SparkSession, root: str) -> DataFrame:
    """``name <email>`` labels; any NULL part makes the label NULL."""
    return _src(spark, root, "bank_customers").select(
        "customer_id",
        F.concat(F.col("customer_name"), F.lit(" <"), F.col("email"), F.lit(">")).alias("Label"),
    )


def fn_parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date text of the CSV extracts and the database table, with its parse."""
    csv = parse_csv_lines(_src(spark, root, "txn_csv_lines")).where(~F.col("corrupt"))
    texts = csv.select(F.col("transaction_date").alias("raw")).union(
        _src(spark, root, "txn_db").select(F.col("transaction_date").alias("raw"))
    )
    return texts.distinct().select("raw", parse_timestamp(F.col("raw")).alias("parsed"))


def fn_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar day of each loaded transaction (no time-zone shift)."""
    fact = _fact_load(spark, root).fact
    return fact.select("TransactionID", F.to_date("TransactionDate").alias("TransactionDay"))


def fn_coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """CSV fields coerced to typed IDs, amount and type, NULL where a value does not convert."""
    csv = parse_csv_lines(_src(spark, root, "txn_csv_lines")).where(~F.col("corrupt"))
    return csv.select(
        "file_name",
        "line_no",
        to_whole_number(F.col("transaction_id")).alias("transaction_id"),
        to_whole_number(F.col("account_id")).alias("account_id"),
        text_to_money(F.col("amount")).alias("amount"),
        F.col("transaction_type"),
        to_whole_number(F.col("branch_id")).alias("branch_id"),
    )


def fn_null_default(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the sum of its signed changes; zero, never NULL, without facts."""
    fact = _fact_load(spark, root).fact
    sums = RP.account_change_sums(_src(spark, root, "accounts"), fact)
    return sums.select("account_id", "ChangeSum")


def fn_money_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Per account, balance minus its summed changes, exact to the cent."""
    fact = _fact_load(spark, root).fact
    sums = RP.account_change_sums(_src(spark, root, "accounts"), fact)
    return sums.select(
        "account_id",
        "balance",
        (F.col("balance") - F.col("ChangeSum")).cast(RP.CURRENT_BALANCE).alias("NewBalance"),
    )


def fn_conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Workbook amounts as DECIMAL(15,2), rounded half away from zero; Failed flags overflow."""
    wb = _src(spark, root, "txn_workbook")
    amount = double_to_money(F.col("amount"))
    return wb.select(
        "file_name",
        "row_num",
        amount.alias("Amount"),
        (F.col("amount").isNotNull() & amount.isNull()).alias("Failed"),
    )


def signed_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded transaction's signed change: deposits positive, all else negative."""
    return RP.signed_amounts(_fact_load(spark, root).fact)


# ---------------------------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------------------------


def join_geography(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's city and state names; a missing city nulls both."""
    geo = D.geography(
        _src(spark, root, "bank_customers"), _src(spark, root, "cities"), _src(spark, root, "states")
    )
    return geo.select("customer_id", "city_name", "state_name")


def join_anti_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose customer is NULL or unknown."""
    accounts = _src(spark, root, "accounts")
    missing = orphans(accounts, "customer_id", _src(spark, root, "bank_customers"), "customer_id")
    return missing.select("account_id", "customer_id")


def join_customer_account(spark: SparkSession, root: str) -> DataFrame:
    """Customers paired with their accounts (inner join on customer ID)."""
    customers = _src(spark, root, "bank_customers").select("customer_id", "customer_name")
    accounts = _src(spark, root, "accounts").select("account_id", "customer_id", "account_type")
    return accounts.join(customers, "customer_id").select(
        "customer_id", "account_id", "customer_name", "account_type"
    )


def join_account_fact(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with their loaded transactions; accounts without any keep one NULL row."""
    accounts = _src(spark, root, "accounts").select("account_id")
    fact = _fact_load(spark, root).fact.select("AccountID", "TransactionID", "Amount")
    return left_join_many(accounts, fact, "account_id", "AccountID", ["TransactionID", "Amount"])


def join_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Merged transactions tagged ok, missing_account or missing_branch."""
    rows = FT.transform(read_extracts(spark, root))
    rows = flag_references(rows, "AccountID", _src(spark, root, "accounts"), "account_id", "_a")
    rows = flag_references(rows, "BranchID", _src(spark, root, "branches"), "branch_id", "_b")
    status = (
        F.when(~F.col("_a"), F.lit(FT.MISSING_ACCOUNT))
        .when(~F.col("_b"), F.lit(FT.MISSING_BRANCH))
        .otherwise(F.lit("ok"))
    )
    return rows.select("TransactionID", status.alias("Status"))


# ---------------------------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------------------------


def etl_dim_branch(spark: SparkSession, root: str) -> DataFrame:
    """Validate and replace DimBranch; return the published table."""
    dim = D.dim_branch(_src(spark, root, "branches"))
    return R.load_dimension(spark, dim, C.DIM_BRANCH, warehouse_for(spark, root))


def etl_dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Validate and replace DimAccount; return the published table."""
    dim = D.dim_account(_src(spark, root, "accounts"))
    return R.load_dimension(spark, dim, C.DIM_ACCOUNT, warehouse_for(spark, root))


def etl_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Validate and replace DimCustomer (geography attached, text upper-cased)."""
    dim = D.dim_customer(
        _src(spark, root, "bank_customers"), _src(spark, root, "cities"), _src(spark, root, "states")
    )
    return R.load_dimension(spark, dim, C.DIM_CUSTOMER, warehouse_for(spark, root))


def etl_fact_transform(spark: SparkSession, root: str) -> DataFrame:
    """One clean, typed row per transaction ID, before the key checks."""
    return FT.transform(read_extracts(spark, root))


def etl_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Load and publish FactTransaction and its rejects; return the published fact."""
    wh = warehouse_for(spark, root)
    R.load_fact_tables(spark, root, wh)
    return wh.read(C.FACT_TRANSACTION.name)


def fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rows the fact load set aside, with source, place and first failing reason."""
    wh = warehouse_for(spark, root)
    R.load_fact_tables(spark, root, wh)
    return wh.read(R.REJECTS_TABLE)


def agg_load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Extracted per source, rejected per reason and loaded, for one fact load."""
    return _fact_load(spark, root).metrics


def etl_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the whole star; return the per-table load summary."""
    return R.full_refresh(spark, root, warehouse_for(spark, root))


# ---------------------------------------------------------------------------------------------
# Aggregations, dedup, sorting, set operations
# ---------------------------------------------------------------------------------------------


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the eight source tables."""
    return Q.source_row_counts({name: _src(spark, root, name) for name in C.SOURCES})


def agg_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Database transactions per calendar day of their parsed date (NULL day included)."""
    rows = _db_with_parsed_dates(spark, root)
    return rows.groupBy(F.to_date("transaction_date").alias("Day")).agg(
        F.count(F.lit(1)).alias("TotalTransactions"),
        F.sum("amount").cast(RP.CHANGE_SUM).alias("TotalAmount"),
    )


def agg_having(spark: SparkSession, root: str) -> DataFrame:
    """Database transaction IDs stored more than once (NULL IDs form one group)."""
    db = _src(spark, root, "txn_db")
    return (
        db.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("DuplicateCount"))
        .where(F.col("DuplicateCount") > 1)
    )


def agg_conditional_count(spark: SparkSession, root: str) -> DataFrame:
    """All database rows and those missing an amount or a type, in one pass."""
    db = _src(spark, root, "txn_db")
    return db.agg(
        F.count(F.lit(1)).alias("RecordCount"),
        F.count_if(F.col("amount").isNull() | F.col("transaction_type").isNull()).alias("NullRows"),
    )


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The winning copy of each transaction ID: source, file and position."""
    rows = extracted_rows(read_extracts(spark, root)).where(~F.col("corrupt"))
    rows = rows.withColumn("_tid", to_whole_number(F.col("transaction_id"))).where(
        F.col("_tid").isNotNull()
    )
    order = ["source_rank", "file_name", "position", *DB_TIE_COLUMNS]
    winners = first_copies(rows, "_tid", order, ["source", "file_name", "position"])
    return winners.withColumnRenamed("_tid", "transaction_id")


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """DimAccount with its place when ordered by type, balance and ID, NULLs first."""
    dim = D.dim_account(_src(spark, root, "accounts"))
    order = [
        F.asc_nulls_first(F.lower(F.rtrim("AccountType"))),
        F.asc_nulls_first("AccountType"),
        F.asc_nulls_first("Balance"),
        F.asc_nulls_first("AccountID"),
    ]
    return with_positions(dim, order).select("position", "AccountID", "AccountType", "Balance")


def limit_preview(spark: SparkSession, root: str) -> DataFrame:
    """A few database transaction rows, unsorted."""
    return _src(spark, root, "txn_db").limit(PREVIEW_ROWS)


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """The three transaction sources stacked by name with source, rank and position."""
    return _union(read_extracts(spark, root))


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Account IDs cited by workbook rows, then by database rows; duplicates kept."""
    wb = _src(spark, root, "txn_workbook").select("account_id")
    db = _src(spark, root, "txn_db").select("account_id")
    return wb.union(db)


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------


def report_daily_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Daily count and total of loaded transactions over the report range."""
    fact = _fact_load(spark, root).by_month
    return RP.daily_transactions(fact, DAILY_START, DAILY_END)


def report_branch_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and day, number and total amount of the stored transactions."""
    return RP.branch_daily_totals(_fact_load(spark, root).fact)


def report_account_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Closing balance of each account on every day it had transactions, from the stored tables."""
    star = _star(spark, root)
    return RP.account_daily_balance(star.dim_account, star.fact)


def etl_transaction_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the star, then replace the wide table of its transactions; return that table."""
    wh = warehouse_for(spark, root)
    R.full_refresh(spark, root, wh)
    return R.refresh_mart(wh)


def dq_source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions for which the sources deliver different amounts."""
    return Q.source_conflicts(FT.keyed_rows(read_extracts(spark, root)))


def dq_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Extracted rows per source and days between transaction and extract."""
    return Q.late_rows(read_extracts(spark, root))


def report_rejects_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of the fact load per source, file and reason."""
    return RP.rejects_by_source(_fact_load(spark, root).rejects)


def report_monthly_account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month: number of transactions, net signed change and turnover."""
    return RP.monthly_account_activity(_fact_load(spark, root).fact)


def report_balance_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Balance report for customers whose name contains the report pattern."""
    star = _star(spark, root)
    return RP.balance_per_customer(star.dim_customer, star.dim_account, star.fact, BALANCE_NAME)


def report_account_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The transaction rows behind the balance report, ordered by type and time."""
    star = _star(spark, root)
    return RP.account_ledger(star.dim_customer, star.dim_account, star.fact, BALANCE_NAME)


def report_balance_all_customers(spark: SparkSession, root: str) -> DataFrame:
    """Balance after transactions of every active account of every named customer."""
    star = _star(spark, root)
    return RP.balance_all_customers(star.dim_customer, star.dim_account, star.fact)


def cte_customer_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The joined rows the balance report aggregates, for every named customer."""
    star = _star(spark, root)
    return RP.cte_rows(star.dim_customer, star.dim_account, star.fact, "")


def agg_multi_key(spark: SparkSession, root: str) -> DataFrame:
    """Balance report for every named customer, grouped on name, type and balance."""
    star = _star(spark, root)
    return RP.balance_per_customer(star.dim_customer, star.dim_account, star.fact, "")


def sql_table_function(spark: SparkSession, root: str) -> DataFrame:
    """The daily report called from SQL with typed date arguments."""
    star = _star(spark, root)
    register_report_functions(spark, star.dim_customer, star.dim_account, star.fact)
    return spark.sql(
        "SELECT * FROM DailyTransaction(:start_date, :end_date) ORDER BY Date",
        args={"start_date": DAILY_START, "end_date": DAILY_END},
    )


# ---------------------------------------------------------------------------------------------
# Audits
# ---------------------------------------------------------------------------------------------


def dq_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each warehouse table of a full refresh."""
    return Q.row_counts(_star(spark, root).tables())


def dq_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse table: rows, and rows missing a watched value."""
    return Q.null_profile(_star(spark, root).tables())


def dq_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transaction IDs carried by more than one raw extracted row."""
    return Q.duplicate_keys(_union(read_extracts(spark, root)))


def dq_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Merged transactions with an unknown account; accounts with an unknown customer."""
    _, dim_account, dim_customer = R.build_dimensions(spark, root)
    transformed = FT.transform(read_extracts(spark, root))
    return Q.orphan_report(transformed, dim_account, dim_customer)


def dq_case_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Customer-dimension values breaking the casing rules."""
    dim = D.dim_customer(
        _src(spark, root, "bank_customers"), _src(spark, root, "cities"), _src(spark, root, "states")
    )
    return Q.case_conformance(dim)


def dq_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each warehouse column's declared shape next to what the data holds."""
    return Q.column_profile(_star(spark, root).tables())


def dq_date_formats(spark: SparkSession, root: str) -> DataFrame:
    """Per source, how many dates each parsing rule handled, with a sample."""
    return Q.date_formats(extracted_rows(read_extracts(spark, root)))


def dq_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Raw extracted rows the typed fact table would refuse, per rule and column."""
    return Q.constraint_violations(extracted_rows(read_extracts(spark, root)))


# ---------------------------------------------------------------------------------------------
# Warehouse reads and sinks
# ---------------------------------------------------------------------------------------------


def scan_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """DimAccount read back from the catalog; its plain and its qualified name must agree."""
    wh = warehouse_for(spark, root)
    etl_dim_account(spark, root)
    plain = wh.by_plain_name(C.DIM_ACCOUNT.name)
    qualified = spark.table(f"{wh.database}.{C.DIM_ACCOUNT.name}")
    if set(plain.inputFiles()) != set(qualified.inputFiles()):
        raise RuntimeError(f"{C.DIM_ACCOUNT.name} names two different tables")
    return qualified


def sink_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """DimBranch written twice, each write replacing the table; read back once."""
    wh = warehouse_for(spark, root)
    dim = D.dim_branch(_src(spark, root, "branches"))
    R.load_dimension(spark, dim, C.DIM_BRANCH, wh)
    return R.load_dimension(spark, dim, C.DIM_BRANCH, wh)


def sink_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    """CSV rows written to a typed staging table; rows that do not fit set aside."""
    csv = parse_csv_lines(_src(spark, root, "txn_csv_lines"))
    wh = warehouse_for(spark, root)
    return write_with_rejects(csv, wh)

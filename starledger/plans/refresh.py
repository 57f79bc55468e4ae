"""The full refresh: build the whole star and publish it as one unit.

Order of work:

1. build the three dimensions and check every one against its contract; any violation stops
   the job before a single table is written;
2. load the fact into a fresh run folder (tagging every extracted row loaded or rejected), and see
   that no row got lost;
3. write DimBranch, DimAccount and DimCustomer beside it;
4. publish the five tables together; the fact and its rejects stay where the load wrote them.

Reports read the published fact, which ``current_fact`` loads again only when the landing area has
changed. A rerun, or a restart after a stop anywhere, publishes identical tables; readers never see a
mix of old and new ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starledger import contracts as C
from starledger.operators.validate import require_contract
from starledger.plans import dimensions as D
from starledger.plans import fact as FT
from starledger.plans.reports import transaction_mart
from starledger.sinks.warehouse import Warehouse
from starledger.sources.landing import TransactionExtracts, landing_state, read_extracts, read_source

REJECTS_TABLE = C.FACT_REJECTS.name
MART_TABLE = "TransactionMart"
FACT_SOURCES = ["txn_workbook", "txn_csv_lines", "txn_db", "accounts", "branches"]
LOADED_ROWS = "LoadedRows"  # folder of a run with all tagged rows


@dataclass
class Star:
    """The lazily built star: three dimensions and the fact load."""

    dim_branch: DataFrame
    dim_account: DataFrame
    dim_customer: DataFrame
    load: FT.FactLoad

    @property
    def fact(self) -> DataFrame:
        return self.load.fact

    def tables(self) -> dict[str, DataFrame]:
        return {
            C.DIM_BRANCH.name: self.dim_branch,
            C.DIM_ACCOUNT.name: self.dim_account,
            C.DIM_CUSTOMER.name: self.dim_customer,
            C.FACT_TRANSACTION.name: self.fact,
        }


def build_dimensions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    branches = read_source(spark, root, "branches")
    accounts = read_source(spark, root, "accounts")
    customers = read_source(spark, root, "bank_customers")
    cities = read_source(spark, root, "cities")
    states = read_source(spark, root, "states")
    return (
        D.dim_branch(branches),
        D.dim_account(accounts),
        D.dim_customer(customers, cities, states),
    )


def build_star(spark: SparkSession, root: str, warehouse: Warehouse) -> Star:
    """The dimensions of the landing area at ``root``, with the published fact."""
    branch, account, customer = build_dimensions(spark, root)
    return Star(branch, account, customer, current_fact(spark, root, warehouse))


def count_extracted(extracts: TransactionExtracts) -> int:
    """Rows of the three sources, counted without the load: CSV headers and blank lines are none."""
    data_lines = extracts.csv_lines.where("line_no > 1 and line not in ('', '\\r')")
    return extracts.workbook.count() + data_lines.count() + extracts.database.count()


@dataclass
class FactRun:
    """A fact load in a run folder, and what a manifest must say to publish it from there."""

    load: FT.FactLoad
    folders: dict[str, tuple[str, list[str]]]
    state: dict


def load_fact(spark: SparkSession, root: str, warehouse: Warehouse, run: str) -> FactRun:
    """Load the extracts under ``root`` into ``run``; fails if a row is neither loaded nor rejected."""
    delivery = landing_state(spark, root, FACT_SOURCES)
    extracts = read_extracts(spark, root)
    accounts, branches = read_source(spark, root, "accounts"), read_source(spark, root, "branches")
    path = warehouse.run_path(run, LOADED_ROWS)
    load = FT.load(extracts, accounts, branches, path)
    extracted, tagged = count_extracted(extracts), load.tagged.count()
    if tagged != extracted:
        raise RuntimeError(f"{extracted} rows extracted, but {tagged} loaded or rejected")
    folders = {}
    for table, rows, rejected in ((C.FACT_TRANSACTION.name, load.fact, "false"), (REJECTS_TABLE, load.rejects, "true")):
        folder = f"{path}/{FT.REJECTED}={rejected}"
        if not warehouse.exists(folder):  # no such rows
            folder = warehouse.write(run, table, rows.limit(0))
        folders[table] = folder, rows.columns
    state = {"delivery": delivery, "path": path, "fact": folders[C.FACT_TRANSACTION.name][0]}
    return FactRun(load, folders, {"fact_load": state})


def load_fact_tables(spark: SparkSession, root: str, warehouse: Warehouse) -> FT.FactLoad:
    """Load and publish FactTransaction with its rejects; return the published load."""
    run = warehouse.new_run()
    fact = load_fact(spark, root, warehouse, run)
    warehouse.publish(run, [], extra=fact.state, folders=fact.folders)
    return fact.load


def current_fact(spark: SparkSession, root: str, warehouse: Warehouse) -> FT.FactLoad:
    """The published fact load of the landing area at ``root``.

    Loads and publishes it first if there is none, or if a file of the landing area has changed
    since. So reports share one stored fact and leave no copies behind.
    """
    document = warehouse.payload()
    state = document.get("fact_load", {})
    published = state.get("fact") == document.get("tables", {}).get(C.FACT_TRANSACTION.name, "")
    if published and state["delivery"] == landing_state(spark, root, FACT_SOURCES):
        return FT.FactLoad(spark.read.schema(FT.TAGGED_SCHEMA).parquet(state["path"]))
    return load_fact_tables(spark, root, warehouse)


def full_refresh(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Validate, load, write and publish the star; return the load summary.

    Summary rows: TableName, RowsLoaded (rows written) and RowsRejected (0 for the dimensions,
    the fact's rejects).
    """
    dimensions = list(zip((C.DIM_BRANCH, C.DIM_ACCOUNT, C.DIM_CUSTOMER), build_dimensions(spark, root)))
    rows = [(contract.name, require_contract(df, contract), 0) for contract, df in dimensions]
    run = warehouse.new_run()
    fact = load_fact(spark, root, warehouse, run)
    for contract, df in dimensions:
        warehouse.write(run, contract.name, df)
    metrics = {r["Metric"]: r["Value"] for r in fact.load.metrics.collect()}
    rejected = sum(metrics[f"rejected_{r}"] for r in FT.REJECT_REASONS)
    warehouse.publish(run, [c.name for c, _ in dimensions], extra=fact.state, folders=fact.folders)
    rows.append((C.FACT_TRANSACTION.name, metrics["loaded"], rejected))
    return spark.createDataFrame(rows, "TableName string, RowsLoaded bigint, RowsRejected bigint")


def load_dimension(
    spark: SparkSession, df: DataFrame, contract: C.TableContract, warehouse: Warehouse
) -> DataFrame:
    """Validate one dimension and replace its published table; return the published rows."""
    require_contract(df, contract)
    run = warehouse.new_run()
    warehouse.write(run, contract.name, df)
    warehouse.publish(run, [contract.name])
    return warehouse.read(contract.name)


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Replace ``TransactionMart``, the stored facts with their account, customer, place and branch."""
    star = warehouse.snapshot()
    tables = (C.FACT_TRANSACTION, C.DIM_ACCOUNT, C.DIM_CUSTOMER, C.DIM_BRANCH)
    run = warehouse.new_run()
    warehouse.write(run, MART_TABLE, transaction_mart(*[star[t.name] for t in tables]))
    warehouse.publish(run, [MART_TABLE])
    return warehouse.read(MART_TABLE)

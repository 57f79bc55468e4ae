"""Checking rows against a table contract before they are written.

A typed warehouse table refuses a NULL or repeated key and text longer than its declared
limit. Parquet enforces none of this, so every load checks first: one aggregation counts the
NULL keys and over-long values, one grouping counts repeated keys (combined on the map side, so
a hot key costs nothing extra), and a failed check raises before anything is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.contracts import TableContract


class ContractViolation(ValueError):
    """Raised when rows break their table contract; ``violations`` maps rule to row count."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        detail = ", ".join(f"{k}={v}" for k, v in sorted(violations.items()))
        super().__init__(f"{table}: rows break the table contract ({detail})")


def contract_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row of counters: ``rows`` (all rows), then violations ``not_null:<key>``,
    ``unique:<key>`` and ``max_length:<col>``."""
    checks = [F.count(F.lit(1)).alias("rows")]
    for k in contract.key:
        checks.append(F.count_if(F.col(k).isNull()).alias(f"not_null:{k}"))
    for c, limit in contract.lengths.items():
        checks.append(F.count_if(F.length(c) > limit).alias(f"max_length:{c}"))
    counters = df.agg(*checks)
    if contract.key:
        keys = [F.col(k) for k in contract.key]
        repeats = (
            df.where(reduce(lambda a, b: a & b, [k.isNotNull() for k in keys]))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias(f"unique:{','.join(contract.key)}"))
        )
        counters = counters.crossJoin(repeats)
    return counters


def check_contract(df: DataFrame, contract: TableContract) -> dict[str, int]:
    """Counters of ``contract_violations`` as a dict (one small row reaches the driver)."""
    row = contract_violations(df, contract).collect()[0].asDict()
    return {k: int(v or 0) for k, v in row.items()}


def require_contract(df: DataFrame, contract: TableContract) -> int:
    """Raise ``ContractViolation`` when any row breaks the contract; else return the row count."""
    counters = check_contract(df, contract)
    bad = {k: v for k, v in counters.items() if v and k != "rows"}
    if bad:
        raise ContractViolation(contract.name, bad)
    return counters["rows"]

"""Writing CSV transaction rows to a typed staging table, with rejects set aside.

Each parsed CSV row gets the first reason that applies, or none:

* ``corrupt_line``: the line did not have six fields;
* ``invalid_id``: the transaction ID is NULL or not a whole number;
* ``invalid_value``: account or branch NULL or not a whole number, amount NULL, not a plain
  number or outside DECIMAL(15,2) after rounding to cents, type longer than 50 characters.

Accepted rows go to ``StagingTransaction`` with typed columns (the date stays text), rejected
rows to ``StagingRejects``; both come from one materialised set of tagged rows, and both are
published together. Accepted plus rejected equals input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.contracts import MONEY
from starledger.functions.values import text_to_money, to_whole_number
from starledger.plans.fact import MAX_TYPE_LENGTH
from starledger.session import materialize
from starledger.sinks.warehouse import Warehouse

STAGING_TABLE = "StagingTransaction"
STAGING_REJECTS = "StagingRejects"


def tag_staging_rows(parsed_csv: DataFrame) -> DataFrame:
    typed = parsed_csv.select(
        "file_name",
        "line_no",
        "corrupt",
        to_whole_number(F.col("transaction_id")).alias("transaction_id"),
        to_whole_number(F.col("account_id")).alias("account_id"),
        F.col("transaction_date"),
        text_to_money(F.col("amount")).cast(MONEY).alias("amount"),
        F.col("transaction_type"),
        to_whole_number(F.col("branch_id")).alias("branch_id"),
    )
    reason = (
        F.when(F.col("corrupt"), F.lit("corrupt_line"))
        .when(F.col("transaction_id").isNull(), F.lit("invalid_id"))
        .when(
            F.col("account_id").isNull()
            | F.col("branch_id").isNull()
            | F.col("amount").isNull()
            | (F.length("transaction_type") > MAX_TYPE_LENGTH),
            F.lit("invalid_value"),
        )
    )
    return typed.withColumn("reject_reason", reason)


def write_with_rejects(parsed_csv: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write accepted and rejected rows; return (file_name, line_no, reject_reason) per row."""
    tagged = materialize(tag_staging_rows(parsed_csv))
    accepted = tagged.where(F.col("reject_reason").isNull()).drop("corrupt", "reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "reject_reason"
    )
    run = warehouse.new_run()
    warehouse.write(run, STAGING_TABLE, accepted)
    warehouse.write(run, STAGING_REJECTS, rejected)
    warehouse.publish(run, [STAGING_TABLE, STAGING_REJECTS])
    return tagged.select("file_name", "line_no", "reject_reason")

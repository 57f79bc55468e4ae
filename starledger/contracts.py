"""Table contracts: the declared schema, key and text-length limits of every table.

Raw sources are read with these schemas instead of inferring them, and the warehouse tables
are checked against them before anything is written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    """Schema, primary key and maximum text lengths of one table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return self.schema.simpleString()


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """``"a BIGINT, b DECIMAL(15,2)"`` -> StructType (all fields nullable)."""
    fields = []
    for name, type_name, precision, scale in re.findall(
        r"(\w+)\s+([A-Z_]+)(?:\((\d+),(\d+)\))?", columns
    ):
        if type_name == "DECIMAL":
            dtype = T.DecimalType(int(precision), int(scale))
        else:
            dtype = _TYPES[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


# ---------------------------------------------------------------------------
# Raw sources of the load (operational database and the two file extracts).
# ---------------------------------------------------------------------------

STATES = TableContract("states", _schema("state_id BIGINT, state_name STRING"), ("state_id",))
CITIES = TableContract(
    "cities", _schema("city_id BIGINT, city_name STRING, state_id BIGINT"), ("city_id",)
)
BRANCHES = TableContract(
    "branches",
    _schema("branch_id BIGINT, branch_name STRING, branch_location STRING"),
    ("branch_id",),
)
BANK_CUSTOMERS = TableContract(
    "bank_customers",
    _schema(
        "customer_id BIGINT, customer_name STRING, address STRING, city_id BIGINT, "
        "age INT, gender STRING, email STRING"
    ),
    ("customer_id",),
)
ACCOUNTS = TableContract(
    "accounts",
    _schema(
        "account_id BIGINT, customer_id BIGINT, account_type STRING, balance DECIMAL(15,2), "
        "date_opened DATE, status STRING"
    ),
    ("account_id",),
)
TXN_WORKBOOK = TableContract(
    "txn_workbook",
    _schema(
        "file_name STRING, row_num INT, transaction_id BIGINT, account_id BIGINT, "
        "transaction_date TIMESTAMP_NTZ, amount DOUBLE, transaction_type STRING, branch_id BIGINT"
    ),
)
TXN_CSV_LINES = TableContract(
    "txn_csv_lines", _schema("file_name STRING, line_no INT, line STRING")
)
TXN_DB = TableContract(
    "txn_db",
    _schema(
        "transaction_id BIGINT, account_id BIGINT, transaction_date STRING, "
        "amount DECIMAL(15,2), transaction_type STRING, branch_id BIGINT"
    ),
)

SOURCES = {
    c.name: c
    for c in (STATES, CITIES, BRANCHES, BANK_CUSTOMERS, ACCOUNTS, TXN_WORKBOOK, TXN_CSV_LINES, TXN_DB)
}

# The six transaction fields every extract carries, in file order.
TRANSACTION_FIELDS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "branch_id",
)

# ---------------------------------------------------------------------------
# Warehouse (star schema). The first column is the primary key; lengths are
# the declared VARCHAR limits in characters.
# ---------------------------------------------------------------------------

DIM_BRANCH = TableContract(
    "DimBranch",
    _schema("BranchID BIGINT, BranchName STRING, BranchLocation STRING"),
    ("BranchID",),
    {"BranchName": 100, "BranchLocation": 200},
)
DIM_ACCOUNT = TableContract(
    "DimAccount",
    _schema(
        "AccountID BIGINT, CustomerID BIGINT, AccountType STRING, Balance DECIMAL(15,2), "
        "DateOpened DATE, Status STRING"
    ),
    ("AccountID",),
    {"AccountType": 50, "Status": 20},
)
DIM_CUSTOMER = TableContract(
    "DimCustomer",
    _schema(
        "CustomerID BIGINT, CustomerName STRING, Address STRING, CityName STRING, "
        "StateName STRING, Age INT, Gender STRING, Email STRING"
    ),
    ("CustomerID",),
    {
        "CustomerName": 100,
        "Address": 200,
        "CityName": 50,
        "StateName": 50,
        "Gender": 10,
        "Email": 100,
    },
)
FACT_TRANSACTION = TableContract(
    "FactTransaction",
    _schema(
        "TransactionID BIGINT, AccountID BIGINT, TransactionDate TIMESTAMP_NTZ, "
        "Amount DECIMAL(15,2), TransactionType STRING, BranchID BIGINT"
    ),
    ("TransactionID",),
    {"TransactionType": 50},
    {"AccountID": "DimAccount", "BranchID": "DimBranch"},
)
FACT_REJECTS = TableContract(
    "FactTransactionRejects",
    _schema(
        "source STRING, file_name STRING, position INT, transaction_id STRING, reject_reason STRING"
    ),
)

WAREHOUSE = {c.name: c for c in (DIM_BRANCH, DIM_ACCOUNT, DIM_CUSTOMER, FACT_TRANSACTION)}

# The fact's amount column type, and its range: DECIMAL(15,2) holds |x| < 10^13.
MONEY = T.DecimalType(15, 2)

"""The fact load: merge three transaction extracts into FactTransaction, with rejects.

Every extracted row (malformed CSV lines included) ends either loaded or rejected with the first
reason that applies, in this order:

``invalid_id``      the transaction ID is NULL or not a whole number (trailing ``.0`` allowed);
                    tagged before deduplication so NULL IDs never form one hot group;
``duplicate``       a later copy of an ID: workbook beats CSV beats database, then smaller file
                    name and row or line number; database copies tie on their other columns,
                    NULLs first; exact repeats are duplicates too;
``invalid_date``    the winning copy's date does not parse (the ID is lost even when another
                    copy had a good date);
``invalid_value``   account or branch missing or not a whole number, amount missing, not a
                    plain number or outside DECIMAL(15,2) after rounding to cents, type longer
                    than 50 characters; malformed CSV lines land here as well;
``missing_account`` the account is not in the account master;
``missing_branch``  the branch is not in the branch master.

Loaded plus rejected equals extracted. The tagged rows are written once as Parquet, rejected rows
apart and loaded ones by month, so the fact, the rejects and the counters are cut from the same
result and reports read only the columns and months they need. The warehouse publishes these
folders as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger import contracts as C
from starledger.functions.dates import parse_timestamp
from starledger.functions.values import null_tokens
from starledger.operators.dedup import first_copy_flags
from starledger.operators.keys import flag_references
from starledger.operators.union import (
    DB_TIE_COLUMNS,
    ROW_IDENTITY,
    TYPED_NUMBERS,
    UNREAD_DATE,
    extracted_rows,
    text_numbers,
)
from starledger.session import stored
from starledger.sources.landing import TransactionExtracts

INVALID_ID = "invalid_id"
DUPLICATE = "duplicate"
INVALID_DATE = "invalid_date"
INVALID_VALUE = "invalid_value"
MISSING_ACCOUNT = "missing_account"
MISSING_BRANCH = "missing_branch"
REJECT_REASONS = [INVALID_ID, DUPLICATE, INVALID_DATE, INVALID_VALUE, MISSING_ACCOUNT, MISSING_BRANCH]

MONTH = "_month"  # of loaded rows, as in 202401; the folders they are stored in
REJECTED = "_rejected"
FACT_COLUMNS = C.FACT_TRANSACTION.columns
REJECT_COLUMNS = C.FACT_REJECTS.columns
COUNTED = ["source", "reject_reason"]  # what the counters need to know of every row
TAGGED_SCHEMA = T.StructType(
    [*C.FACT_REJECTS.schema, *C.FACT_TRANSACTION.schema, T.StructField(REJECTED, T.BooleanType()), T.StructField(MONTH, T.IntegerType())]
)
MAX_TYPE_LENGTH = C.FACT_TRANSACTION.lengths["TransactionType"]


def read_values(rows: DataFrame) -> DataFrame:
    """Typed reading of extracted text, as the fact load does it.

    Renames the amount text to ``amount_text`` and adds ``TransactionID``, ``AccountID``,
    ``BranchID`` (whole numbers), ``_cents`` (amount rounded to cents, unbounded), ``Amount``
    (DECIMAL(15,2) or NULL), ``TransactionDate`` (typed workbook date, or the parsed text) and
    ``TransactionType`` (text as stored). Numbers that ``rows`` already have are not read again.
    """
    rows = rows.select("*", *[n for n, name in zip(text_numbers(), TYPED_NUMBERS) if name not in rows.columns])
    # Column names resolve ignoring case, so the text amount is renamed before the typed
    # ``Amount`` appears beside it.
    rows = rows.withColumnRenamed("amount", "amount_text").select(
        "*",
        null_tokens(F.col(UNREAD_DATE if UNREAD_DATE in rows.columns else "transaction_date")).alias("_date_text"),
        null_tokens(F.col("transaction_type")).alias("TransactionType"),
    )
    date = F.coalesce(F.col("typed_date"), parse_timestamp(F.col("_date_text")))
    return rows.select(
        "*", date.alias("TransactionDate"), F.col("_cents").try_cast("decimal(15,2)").alias("Amount")
    ).drop("_date_text")


def _value_problem() -> F.Column:
    return (
        F.col("AccountID").isNull()
        | F.col("BranchID").isNull()
        | F.col("Amount").isNull()
        | (F.length("TransactionType") > MAX_TYPE_LENGTH)
    )


def keyed_rows(extracts: TransactionExtracts, spread: bool = False) -> DataFrame:
    """Every extracted row with a row identity, its ``TransactionID`` and ``_early``: the
    reason decided before deduplication (``invalid_value`` for malformed lines,
    ``invalid_id``), else NULL. Only cheap expressions: this feeds both sides of the dedup."""
    rows = extracted_rows(extracts, spread)
    early = F.when(F.col("corrupt"), F.lit(INVALID_VALUE)).when(
        F.col("TransactionID").isNull(), F.lit(INVALID_ID)
    )
    return rows.withColumn("_early", early)


DEDUP_ORDER = ["source_rank", "file_name", "position", *DB_TIE_COLUMNS]


def tag_candidates(rows: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """``reject_reason`` for keyed rows: ``_early`` when set, ``duplicate`` for every copy but
    the first, then ``invalid_date`` and ``invalid_value`` for the first copy; NULL when the
    row goes on to the key checks. Typed values are read once, after the first copies are
    known."""
    flagged = first_copy_flags(
        rows,
        "TransactionID",
        DEDUP_ORDER,
        identity=identity or ROW_IDENTITY,
        competing=F.col("TransactionID").isNotNull(),  # as _early says, in fewer steps
    )
    typed = read_values(flagged)
    reason = (
        F.when(F.col("_early").isNotNull(), F.col("_early"))
        .when(~F.col("_is_first"), F.lit(DUPLICATE))
        .when(F.col("TransactionDate").isNull(), F.lit(INVALID_DATE))
        .when(_value_problem(), F.lit(INVALID_VALUE))
    )
    return typed.withColumn("reject_reason", reason).drop("_is_first")


def tag_first_copies(extracts: TransactionExtracts) -> DataFrame:
    """Extracted rows with typed values and the reasons decided before the key checks.

    ``reject_reason`` is ``invalid_id``, ``duplicate``, ``invalid_date`` or ``invalid_value``,
    or NULL for a row that goes on to the key checks.
    """
    return tag_candidates(keyed_rows(extracts)).drop("_early")


def _stored_from_keyed(extracts: TransactionExtracts, build, path: str | None = None) -> DataFrame:
    """Run ``build(keyed_rows)`` and store its result by outcome and month.

    The keyed rows are scanned anew for each step of the first-copy rule, which needs few of their
    columns or rows at first. That costs less than keeping them all, at any size of the extracts.
    """
    rejected, date = F.col("reject_reason").isNotNull(), F.col("TransactionDate")
    month = F.when(~rejected, F.year(date) * 100 + F.month(date))
    result = build(keyed_rows(extracts, spread=True)).withColumns({REJECTED: rejected, MONTH: month})
    return stored(result, REJECTED, MONTH, path=path)


def transform(extracts: TransactionExtracts) -> DataFrame:
    """One clean, typed row per transaction ID, before the account and branch checks
    (materialised)."""
    # Rejected rows are stored apart and then left. Filtering them out before would move the readings
    # of all values into the filter, which repeats each of them several times for every row.
    rows = _stored_from_keyed(
        extracts, lambda keyed: tag_candidates(keyed).select("reject_reason", *FACT_COLUMNS)
    )
    return rows.where(~F.col(REJECTED)).select(*FACT_COLUMNS)


def check_references(tagged: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Final ``reject_reason``: rows still in the running that cite an unknown account become
    ``missing_account``, then an unknown branch ``missing_branch``.

    Only rows still in the running look up their account and branch; the others carry a NULL
    lookup key, so the key checks add no rows and need no second pass over the tagged rows.
    """
    pending = F.col("reject_reason").isNull()
    checked = tagged.withColumn("_acct_key", F.when(pending, F.col("AccountID")))
    checked = flag_references(checked, "_acct_key", accounts, "account_id", "_account_ok")
    checked = checked.withColumn("_branch_key", F.when(pending, F.col("BranchID")))
    checked = flag_references(checked, "_branch_key", branches, "branch_id", "_branch_ok")
    reason = (
        F.when(~pending, F.col("reject_reason"))
        .when(~F.col("_account_ok"), F.lit(MISSING_ACCOUNT))
        .when(~F.col("_branch_ok"), F.lit(MISSING_BRANCH))
    )
    return checked.withColumn("reject_reason", reason).drop(
        "_acct_key", "_branch_key", "_account_ok", "_branch_ok"
    )


def tag_all(extracts: TransactionExtracts, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Every extracted row with its final ``reject_reason`` (NULL when loaded)."""
    return check_references(tag_first_copies(extracts), accounts, branches)


@dataclass
class FactLoad:
    """The outcome of one fact load: loaded rows, rejects and counters, all cut from one stored
    set of tagged rows."""

    tagged: DataFrame

    @property
    def fact(self) -> DataFrame:
        return self.by_month.select(*FACT_COLUMNS)

    @property
    def by_month(self) -> DataFrame:
        """The loaded rows with ``MONTH``, by which readers can skip folders."""
        return self.tagged.where(~F.col(REJECTED)).select(*FACT_COLUMNS, MONTH)

    @property
    def rejects(self) -> DataFrame:
        return self.tagged.where(REJECTED).select(*REJECT_COLUMNS)

    @property
    def metrics(self) -> DataFrame:
        return load_metrics(self.tagged)


def load(
    extracts: TransactionExtracts, accounts: DataFrame, branches: DataFrame, path: str | None = None
) -> FactLoad:
    """Tag every extracted row and store the result once, in ``path`` if given."""

    def build(keyed: DataFrame) -> DataFrame:
        tagged = check_references(tag_candidates(keyed).drop("_early"), accounts, branches)
        # Where a loaded row came from is not read again, and would take a quarter of the space.
        rejected = F.col("reject_reason").isNotNull()
        texts = [c if c in COUNTED else F.when(rejected, F.col(c)).alias(c) for c in REJECT_COLUMNS]
        return tagged.select(*texts, *FACT_COLUMNS)

    return FactLoad(_stored_from_keyed(extracts, build, path))


METRIC_NAMES = [
    "extracted_workbook",
    "extracted_csv",
    "extracted_database",
    *[f"rejected_{r}" for r in REJECT_REASONS],
    "loaded",
]


def _metric_conditions() -> list[tuple[str, F.Column]]:
    return [
        ("extracted_workbook", F.col("source") == "workbook"),
        ("extracted_csv", F.col("source") == "csv"),
        ("extracted_database", F.col("source") == "database"),
        *[(f"rejected_{r}", F.col("reject_reason") == r) for r in REJECT_REASONS],
        ("loaded", F.col("reject_reason").isNull()),
    ]


def load_metrics(tagged: DataFrame) -> DataFrame:
    """Ten counters of one load in a single pass: extracted per source, rejected per reason,
    loaded. They reconcile: the three extracted counts sum to rejected plus loaded."""
    counts = tagged.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in _metric_conditions()]
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name in METRIC_NAMES)
    return counts.selectExpr(f"stack({len(METRIC_NAMES)}, {pairs}) as (Metric, Value)")

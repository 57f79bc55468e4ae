"""The reports as SQL table functions with typed arguments.

``DailyTransaction(start_date DATE, end_date DATE)`` and ``BalancePerCustomer(name STRING)``
are registered as temporary SQL table functions over views of the star, so SQL callers get the
same rows as the DataFrame reports. Callers bind arguments as parameters
(``spark.sql("SELECT * FROM DailyTransaction(:s, :e)", args={...})``), never by pasting text.
The day filter ``to_date(TransactionDate) BETWEEN start_date AND end_date`` is rewritten by
the optimiser into a timestamp range, so it still reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_VIEW = "starledger_fact"
ACCOUNT_VIEW = "starledger_dim_account"
CUSTOMER_VIEW = "starledger_dim_customer"

DAILY_TRANSACTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION DailyTransaction(start_date DATE, end_date DATE)
RETURNS TABLE (Date DATE, TotalTransactions BIGINT, TotalAmount DECIMAL(25,2))
RETURN
  SELECT to_date(TransactionDate) AS Date,
         count(*) AS TotalTransactions,
         CAST(sum(Amount) AS DECIMAL(25,2)) AS TotalAmount
  FROM {FACT_VIEW}
  WHERE to_date(TransactionDate) BETWEEN start_date AND end_date
  GROUP BY to_date(TransactionDate)
"""

# The name matches anywhere ignoring case, with % and _ live; NULL names never match.
# A backslash in the name is an ordinary character, so it is doubled for ILIKE.
BALANCE_PER_CUSTOMER_SQL = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION BalancePerCustomer(name STRING)
RETURNS TABLE (CustomerName STRING, AccountType STRING, Balance DECIMAL(15,2),
               CurrentBalance DECIMAL(26,2))
RETURN
  WITH changes AS (
    SELECT AccountID,
           sum(CASE WHEN lower(rtrim(TransactionType)) = 'deposit' THEN Amount
                    ELSE -Amount END) AS ChangeSum
    FROM {FACT_VIEW}
    GROUP BY AccountID
  )
  SELECT c.CustomerName, a.AccountType, a.Balance,
         CAST(a.Balance - coalesce(sum(ch.ChangeSum), 0) AS DECIMAL(26,2)) AS CurrentBalance
  FROM {CUSTOMER_VIEW} c
  JOIN {ACCOUNT_VIEW} a ON c.CustomerID = a.CustomerID
  LEFT JOIN changes ch ON a.AccountID = ch.AccountID
  WHERE c.CustomerName ILIKE concat('%', replace(name, '\\', '\\\\'), '%')
    AND lower(rtrim(a.Status)) = 'active'
  GROUP BY c.CustomerName, a.AccountType, a.Balance
"""


def register_report_functions(
    spark: SparkSession, dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame
) -> None:
    """Expose the star as views and register the two report table functions."""
    fact.createOrReplaceTempView(FACT_VIEW)
    dim_account.createOrReplaceTempView(ACCOUNT_VIEW)
    dim_customer.createOrReplaceTempView(CUSTOMER_VIEW)
    spark.sql(DAILY_TRANSACTION_SQL)
    spark.sql(BALANCE_PER_CUSTOMER_SQL)

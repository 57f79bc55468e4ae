"""Reference SQL (DuckDB dialect) for the jobs in ``starledger.jobs``.

Each constant states, over the raw landing tables registered as views under their own names,
what one job returns. They are written independently of the Spark code (other functions,
other regex engine, window-based deduplication) so the tests can compare the two. Long
expressions that repeat (the date rules, the CSV split) are generated once below.
"""

from __future__ import annotations

# -------------------------------------------------------------------------------------------
# Building blocks
# -------------------------------------------------------------------------------------------

NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'None')"


def _null_tokens(expr: str) -> str:
    return f"(CASE WHEN {expr} IN {NULL_TOKENS_SQL} THEN NULL ELSE {expr} END)"


def _whole(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\\.0)?') "
        f"THEN TRY_CAST(regexp_replace({expr}, '\\.0$', '') AS BIGINT) END)"
    )


def _cents(expr: str) -> str:
    """Plain-number text rounded half away from zero to cents (unbounded)."""
    cut = f"regexp_replace({expr}, '^(-?[0-9]+)(\\.[0-9]{{0,3}})?[0-9]*$', '\\1\\2')"
    return (
        f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\\.[0-9]+)?') "
        f"THEN round(TRY_CAST({cut} AS DECIMAL(38,3)), 2) END)"
    )


def _money(expr: str) -> str:
    return f"TRY_CAST({_cents(expr)} AS DECIMAL(15,2))"


def _double_text(expr: str) -> str:
    """A double rounded half away from zero to cents, written plainly."""
    return f"CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)), 2) AS VARCHAR)"


_D = "([0-9]{1,2})"
_Y = "([0-9]{4})"
_H = "([01]?[0-9]|2[0-3])"
_M = "([0-5]?[0-9])"


def _ts(text: str, pattern: str, y: int, m: int, d: int, h=None, mi=None, s=None, frac=None) -> str:
    def g(i):
        return f"regexp_extract({text}, '{pattern}', {i})"

    def pad(i, w=2):
        return "'00'" if i is None else f"lpad({g(i)}, {w}, '0')"

    fraction = "''" if frac is None else g(frac)
    canonical = (
        f"{pad(y, 4)} || '-' || {pad(m)} || '-' || {pad(d)} || ' ' || {pad(h)} || ':' || "
        f"{pad(mi)} || ':' || {pad(s)} || {fraction}"
    )
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({canonical} AS TIMESTAMP) END)"


def _date_rules(t: str) -> tuple[list[tuple[str, str]], list[str]]:
    """(primary rules as (name, expr)), [fallback exprs]) for date text ``t``."""
    hms = f" {_H}:{_M}:{_M}"
    primary = [
        ("dd-MM-yyyy HH:mm:ss", _ts(t, f"([0-9]{{2}})-{_D}-{_Y}{hms}", 3, 2, 1, 4, 5, 6)),
        ("yyyy-MM-dd HH:mm:ss", _ts(t, f"{_Y}-{_D}-{_D}{hms}", 1, 2, 3, 4, 5, 6)),
        ("yyyy-MM-dd", _ts(t, f"{_Y}-{_D}-{_D}", 1, 2, 3)),
        ("dd/MM/yyyy HH:mm:ss", _ts(t, f"{_D}/{_D}/{_Y}{hms}", 3, 2, 1, 4, 5, 6)),
        ("MM/dd/yyyy HH:mm:ss", _ts(t, f"{_D}/{_D}/{_Y}{hms}", 3, 1, 2, 4, 5, 6)),
    ]
    fallback = [_ts(t, f"{_Y}-{_D}-{_D}[T ]{_H}:{_M}:{_M}(\\.[0-9]+)?", 1, 2, 3, 4, 5, 6, frac=7)]
    for order in ((3, 1, 2), (3, 2, 1)):
        y, m, d = order
        fallback += [
            _ts(t, f"{_D}-{_D}-{_Y}", y, m, d),
            _ts(t, f"{_D}-{_D}-{_Y} {_H}:{_M}", y, m, d, 4, 5),
            _ts(t, f"{_D}-{_D}-{_Y}{hms}", y, m, d, 4, 5, 6),
        ]
    for order in ((3, 1, 2), (3, 2, 1)):
        y, m, d = order
        fallback += [_ts(t, f"{_D}/{_D}/{_Y}", y, m, d), _ts(t, f"{_D}/{_D}/{_Y} {_H}:{_M}", y, m, d, 4, 5)]
    fallback += [
        _ts(t, f"{_Y}/{_D}/{_D}", 1, 2, 3),
        _ts(t, f"{_Y}/{_D}/{_D} {_H}:{_M}", 1, 2, 3, 4, 5),
        _ts(t, f"{_Y}/{_D}/{_D}{hms}", 1, 2, 3, 4, 5, 6),
        _ts(t, "([0-9]{4})([0-9]{2})([0-9]{2})", 1, 2, 3),
    ]
    months = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
    pat = f"(?i)({months}) {_D}, {_Y}"
    month_no = (
        f"lpad(CAST((strpos('janfebmaraprmayjunjulaugsepoctnovdec', "
        f"lower(regexp_extract({t}, '{pat}', 1))) + 2) // 3 AS VARCHAR), 2, '0')"
    )
    fallback.append(
        f"(CASE WHEN regexp_full_match({t}, '{pat}') THEN TRY_CAST("
        f"regexp_extract({t}, '{pat}', 3) || '-' || {month_no} || '-' || "
        f"lpad(regexp_extract({t}, '{pat}', 2), 2, '0') || ' 00:00:00' AS TIMESTAMP) END)"
    )
    return primary, fallback


def parse_date_sql(t: str) -> str:
    primary, fallback = _date_rules(t)
    parts = ", ".join([e for _, e in primary] + fallback)
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN NULL ELSE COALESCE({parts}) END)"


def date_rule_sql(t: str) -> str:
    primary, fallback = _date_rules(t)
    whens = " ".join(f"WHEN {e} IS NOT NULL THEN '{name}'" for name, e in primary)
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 'missing' {whens} "
        f"WHEN COALESCE({', '.join(fallback)}) IS NOT NULL THEN 'fallback' ELSE 'unparsed' END)"
    )


def _field(i: int) -> str:
    unq = f"regexp_replace(parts[{i}], '^\"(.*)\"$', '\\1')"
    return f"CASE WHEN len(parts) = 6 THEN {_null_tokens(unq)} END"


SCAN_CSV_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t
  FROM txn_csv_lines WHERE line_no > 1
), p AS (
  SELECT file_name, line_no,
    regexp_extract_all(',' || t, ',((?:[^,"]+|"[^"]*"?)*)', 1) AS parts
  FROM l WHERE t <> ''
)
SELECT file_name, line_no, len(parts) <> 6 AS corrupt,
  {_field(1)} AS transaction_id, {_field(2)} AS account_id, {_field(3)} AS transaction_date,
  {_field(4)} AS amount, {_field(5)} AS transaction_type, {_field(6)} AS branch_id
FROM p
"""

# Every extracted row as text with its source, rank and position (malformed lines included).
EXTRACTED_SQL = f"""
SELECT 'workbook' AS source, 0 AS source_rank, file_name, row_num AS position,
  CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(account_id AS VARCHAR) AS account_id,
  strftime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
  {_double_text('amount')} AS amount, transaction_type, CAST(branch_id AS VARCHAR) AS branch_id,
  transaction_date AS typed_date, false AS corrupt,
  NULL::BIGINT AS db_account, NULL::VARCHAR AS db_date, NULL::DECIMAL(15,2) AS db_amount,
  NULL::VARCHAR AS db_type, NULL::BIGINT AS db_branch
FROM txn_workbook
UNION ALL
SELECT 'csv', 1, file_name, line_no, transaction_id, account_id, transaction_date, amount,
  transaction_type, branch_id, NULL::TIMESTAMP, corrupt, NULL, NULL, NULL, NULL, NULL
FROM ({SCAN_CSV_SQL}) c
UNION ALL
SELECT 'database', 2, NULL, NULL, CAST(transaction_id AS VARCHAR), CAST(account_id AS VARCHAR),
  transaction_date, CAST(amount AS VARCHAR), transaction_type, CAST(branch_id AS VARCHAR),
  NULL::TIMESTAMP, false, account_id, transaction_date, amount, transaction_type, branch_id
FROM txn_db
"""

UNION_SOURCES_SQL = f"""
SELECT source, source_rank, file_name, position, transaction_id, account_id, transaction_date,
  amount, transaction_type, branch_id
FROM ({EXTRACTED_SQL}) e WHERE NOT corrupt
"""

_TYPED = f"""
SELECT e.*,
  {_whole(_null_tokens('transaction_id'))} AS tid,
  {_whole(_null_tokens('account_id'))} AS acct,
  {_whole(_null_tokens('branch_id'))} AS branch,
  {_money(_null_tokens('amount'))} AS money,
  COALESCE(typed_date, {parse_date_sql(_null_tokens('transaction_date'))}) AS ts,
  {_null_tokens('transaction_type')} AS ttype
FROM ({EXTRACTED_SQL}) e
"""

_RANKED = f"""
SELECT t.*, CASE WHEN corrupt OR tid IS NULL THEN NULL ELSE row_number() OVER (
  PARTITION BY CASE WHEN corrupt OR tid IS NULL THEN NULL ELSE tid END
  ORDER BY source_rank, file_name NULLS FIRST, position NULLS FIRST, db_account NULLS FIRST,
           db_date NULLS FIRST, db_amount NULLS FIRST, db_type NULLS FIRST, db_branch NULLS FIRST)
  END AS rn
FROM ({_TYPED}) t
"""

# Every extracted row with its first failing reason (NULL when loaded).
TAGGED_SQL = f"""
SELECT r.*, CASE
  WHEN corrupt THEN 'invalid_value'
  WHEN tid IS NULL THEN 'invalid_id'
  WHEN rn > 1 THEN 'duplicate'
  WHEN ts IS NULL THEN 'invalid_date'
  WHEN acct IS NULL OR branch IS NULL OR money IS NULL OR length(ttype) > 50 THEN 'invalid_value'
  WHEN acct NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) THEN 'missing_account'
  WHEN branch NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL) THEN 'missing_branch'
  END AS reject_reason,
  CASE WHEN NOT corrupt AND tid IS NOT NULL AND rn = 1 AND ts IS NOT NULL AND acct IS NOT NULL
        AND branch IS NOT NULL AND money IS NOT NULL AND NOT coalesce(length(ttype) > 50, false)
       THEN true ELSE false END AS transformed
FROM ({_RANKED}) r
"""

FACT_LOAD_SQL = f"""
SELECT tid AS TransactionID, acct AS AccountID, ts AS TransactionDate, money AS Amount,
  ttype AS TransactionType, branch AS BranchID
FROM ({TAGGED_SQL}) x WHERE reject_reason IS NULL
"""

FACT_TRANSFORM_SQL = f"""
SELECT tid AS TransactionID, acct AS AccountID, ts AS TransactionDate, money AS Amount,
  ttype AS TransactionType, branch AS BranchID
FROM ({TAGGED_SQL}) x WHERE transformed
"""

FACT_REJECTS_SQL = f"""
SELECT source, file_name, position, transaction_id, reject_reason
FROM ({TAGGED_SQL}) x WHERE reject_reason IS NOT NULL
"""

LOAD_METRICS_SQL = f"""
WITH x AS ({TAGGED_SQL})
SELECT 'extracted_workbook' AS Metric, count(*) FILTER (WHERE source = 'workbook') AS Value FROM x
UNION ALL SELECT 'extracted_csv', count(*) FILTER (WHERE source = 'csv') FROM x
UNION ALL SELECT 'extracted_database', count(*) FILTER (WHERE source = 'database') FROM x
UNION ALL SELECT 'rejected_invalid_id', count(*) FILTER (WHERE reject_reason = 'invalid_id') FROM x
UNION ALL SELECT 'rejected_duplicate', count(*) FILTER (WHERE reject_reason = 'duplicate') FROM x
UNION ALL SELECT 'rejected_invalid_date', count(*) FILTER (WHERE reject_reason = 'invalid_date') FROM x
UNION ALL SELECT 'rejected_invalid_value', count(*) FILTER (WHERE reject_reason = 'invalid_value') FROM x
UNION ALL SELECT 'rejected_missing_account', count(*) FILTER (WHERE reject_reason = 'missing_account') FROM x
UNION ALL SELECT 'rejected_missing_branch', count(*) FILTER (WHERE reject_reason = 'missing_branch') FROM x
UNION ALL SELECT 'loaded', count(*) FILTER (WHERE reject_reason IS NULL) FROM x
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT tid AS transaction_id, source, file_name, position
FROM ({_RANKED}) r WHERE NOT corrupt AND tid IS NOT NULL AND rn = 1
"""

DAILY_TRANSACTIONS_SQL = f"""
SELECT CAST(TransactionDate AS DATE) AS Date, count(*) AS TotalTransactions,
  CAST(sum(Amount) AS DECIMAL(25,2)) AS TotalAmount
FROM ({FACT_LOAD_SQL}) f
WHERE CAST(TransactionDate AS DATE) BETWEEN DATE '2024-01-18' AND DATE '2024-01-22'
GROUP BY 1 ORDER BY 1
"""

# -------------------------------------------------------------------------------------------
# Dimensions
# -------------------------------------------------------------------------------------------


def _upper(expr: str) -> str:
    """Full upper-casing for the oracle: ß expands to SS as in Unicode's special casing."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


DIM_BRANCH_SQL = """
SELECT branch_id AS BranchID, branch_name AS BranchName, branch_location AS BranchLocation
FROM branches
"""

DIM_ACCOUNT_SQL = """
SELECT account_id AS AccountID, customer_id AS CustomerID, account_type AS AccountType,
  balance AS Balance, date_opened AS DateOpened, status AS Status
FROM accounts
"""

GEOGRAPHY_SQL = """
SELECT c.*, ci.city_name, s.state_name
FROM bank_customers c
LEFT JOIN cities ci ON c.city_id = ci.city_id
LEFT JOIN states s ON ci.state_id = s.state_id
"""

DIM_CUSTOMER_SQL = f"""
SELECT customer_id AS CustomerID, {_upper('customer_name')} AS CustomerName,
  {_upper('address')} AS Address, {_upper('city_name')} AS CityName,
  {_upper('state_name')} AS StateName, age AS Age, {_upper('gender')} AS Gender, email AS Email
FROM ({GEOGRAPHY_SQL}) g
"""

# -------------------------------------------------------------------------------------------
# Reports
# -------------------------------------------------------------------------------------------

_CHANGE = "CASE WHEN lower(rtrim(f.TransactionType)) = 'deposit' THEN f.Amount ELSE -f.Amount END"


def _balance_rows(name_filter: str) -> str:
    return f"""
SELECT c.CustomerID, c.CustomerName, a.AccountID, a.AccountType, a.Balance, f.Amount,
  f.TransactionType, f.TransactionDate, {_CHANGE} AS BalanceChange
FROM ({DIM_CUSTOMER_SQL}) c
JOIN ({DIM_ACCOUNT_SQL}) a ON c.CustomerID = a.CustomerID
LEFT JOIN ({FACT_LOAD_SQL}) f ON a.AccountID = f.AccountID
WHERE {name_filter} AND lower(rtrim(a.Status)) = 'active'
"""


_NAME_RA = "c.CustomerName ILIKE '%ra%'"
_ANY_NAME = "c.CustomerName IS NOT NULL"

BALANCE_PER_CUSTOMER_SQL = f"""
SELECT CustomerName, AccountType, Balance,
  CAST(Balance - coalesce(sum(BalanceChange), 0) AS DECIMAL(26,2)) AS CurrentBalance
FROM ({_balance_rows(_NAME_RA)}) r
GROUP BY CustomerName, AccountType, Balance
"""

ACCOUNT_LEDGER_SQL = f"""
SELECT CustomerName, AccountType, Balance AS InitialBalance, TransactionType, Amount, BalanceChange
FROM ({_balance_rows(_NAME_RA)}) r
"""

CUSTOMER_TRANSACTIONS_SQL = f"""
SELECT CustomerName, AccountType, Balance, Amount, TransactionType, BalanceChange
FROM ({_balance_rows(_ANY_NAME)}) r
"""

MULTI_KEY_BALANCE_SQL = f"""
SELECT CustomerName, AccountType, Balance,
  CAST(Balance - coalesce(sum(BalanceChange), 0) AS DECIMAL(26,2)) AS CurrentBalance
FROM ({_balance_rows(_ANY_NAME)}) r
GROUP BY CustomerName, AccountType, Balance
"""

BALANCE_ALL_CUSTOMERS_SQL = f"""
SELECT CustomerID, AccountID, CustomerName, AccountType, Balance,
  CAST(Balance - coalesce(sum(BalanceChange), 0) AS DECIMAL(26,2)) AS CurrentBalance
FROM ({_balance_rows(_ANY_NAME)}) r
GROUP BY CustomerID, AccountID, CustomerName, AccountType, Balance
"""

REJECTS_BY_SOURCE_SQL = f"""
SELECT source, file_name, reject_reason, count(*) AS Rows
FROM ({FACT_REJECTS_SQL}) r GROUP BY source, file_name, reject_reason
"""

MONTHLY_ACCOUNT_ACTIVITY_SQL = f"""
SELECT f.AccountID, CAST(date_trunc('month', f.TransactionDate) AS DATE) AS Month,
  count(*) AS Transactions, CAST(sum({_CHANGE}) AS DECIMAL(25,2)) AS NetChange,
  CAST(sum(f.Amount) AS DECIMAL(25,2)) AS Turnover
FROM ({FACT_LOAD_SQL}) f GROUP BY 1, 2
"""

SIGNED_AMOUNT_SQL = f"""
SELECT f.TransactionID, f.TransactionType, {_CHANGE} AS BalanceChange FROM ({FACT_LOAD_SQL}) f
"""

ACCOUNT_CHANGE_SUM_SQL = f"""
SELECT a.account_id, CAST(coalesce(sum({_CHANGE}), 0) AS DECIMAL(25,2)) AS ChangeSum
FROM accounts a LEFT JOIN ({FACT_LOAD_SQL}) f ON a.account_id = f.AccountID
GROUP BY a.account_id
"""

NEW_BALANCE_SQL = f"""
SELECT a.account_id, a.balance,
  CAST(a.balance - coalesce(sum({_CHANGE}), 0) AS DECIMAL(26,2)) AS NewBalance
FROM accounts a LEFT JOIN ({FACT_LOAD_SQL}) f ON a.account_id = f.AccountID
GROUP BY a.account_id, a.balance
"""

ACCOUNT_FACT_SQL = f"""
SELECT a.account_id, f.TransactionID, f.Amount
FROM accounts a LEFT JOIN ({FACT_LOAD_SQL}) f ON a.account_id = f.AccountID
"""

TRANSACTION_DAY_SQL = f"""
SELECT TransactionID, CAST(TransactionDate AS DATE) AS TransactionDay FROM ({FACT_LOAD_SQL}) f
"""

FOREIGN_KEY_STATUS_SQL = f"""
SELECT TransactionID, CASE
  WHEN AccountID NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL) THEN 'missing_account'
  WHEN BranchID NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL) THEN 'missing_branch'
  ELSE 'ok' END AS Status
FROM ({FACT_TRANSFORM_SQL}) t
"""

# -------------------------------------------------------------------------------------------
# Single-table operators
# -------------------------------------------------------------------------------------------

PARSED_DB_SQL = f"""
SELECT transaction_id, account_id, {parse_date_sql('transaction_date')} AS transaction_date,
  amount, transaction_type, branch_id
FROM txn_db
"""

VALID_DATE_DB_SQL = f"SELECT * FROM ({PARSED_DB_SQL}) p WHERE transaction_date IS NOT NULL"

DATE_RANGE_DB_SQL = f"""
SELECT * FROM ({VALID_DATE_DB_SQL}) v
WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2024-01-18' AND DATE '2024-01-22'
"""

DB_DAILY_TOTALS_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS Day, count(*) AS TotalTransactions,
  CAST(sum(amount) AS DECIMAL(25,2)) AS TotalAmount
FROM ({PARSED_DB_SQL}) p GROUP BY 1
"""

PARSED_DATE_TEXTS_SQL = f"""
SELECT raw, {parse_date_sql('raw')} AS parsed FROM (
  SELECT transaction_date AS raw FROM ({SCAN_CSV_SQL}) c WHERE NOT corrupt
  UNION SELECT transaction_date FROM txn_db) d
"""

COERCED_CSV_SQL = f"""
SELECT file_name, line_no, {_whole('transaction_id')} AS transaction_id,
  {_whole('account_id')} AS account_id, {_money('amount')} AS amount, transaction_type,
  {_whole('branch_id')} AS branch_id
FROM ({SCAN_CSV_SQL}) c WHERE NOT corrupt
"""

CONFORMED_AMOUNT_SQL = f"""
SELECT file_name, row_num,
  TRY_CAST(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(15,2)) AS Amount,
  amount IS NOT NULL AND TRY_CAST(round(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,10)), 2)
    AS DECIMAL(15,2)) IS NULL AS Failed
FROM txn_workbook
"""

STAGING_REJECTS_SQL = f"""
SELECT file_name, line_no, CASE
  WHEN corrupt THEN 'corrupt_line'
  WHEN {_whole('transaction_id')} IS NULL THEN 'invalid_id'
  WHEN {_whole('account_id')} IS NULL OR {_whole('branch_id')} IS NULL OR {_money('amount')} IS NULL
    OR length(transaction_type) > 50 THEN 'invalid_value'
  END AS reject_reason
FROM ({SCAN_CSV_SQL}) c
"""

SIMPLE_SQL = {
    "project_columns": "SELECT branch_id AS BranchID, branch_name AS BranchName, 'branch' AS SourceTable FROM branches",
    "rename_pascal_case": (
        "SELECT customer_id AS CustomerID, customer_name AS CustomerName, address AS Address, "
        "city_id AS CityID, age AS Age, gender AS Gender, email AS Email FROM bank_customers"
    ),
    "filter_active": "SELECT account_id, status FROM accounts WHERE lower(rtrim(status)) = 'active'",
    "filter_any_null": (
        "SELECT customer_id, customer_name, email FROM bank_customers "
        "WHERE customer_name IS NULL OR email IS NULL"
    ),
    "filter_in_list": (
        "SELECT transaction_id, transaction_type FROM txn_db "
        "WHERE lower(rtrim(transaction_type)) IN ('deposit', 'withdrawal')"
    ),
    "filter_name_like": (
        "SELECT customer_id, customer_name FROM bank_customers "
        "WHERE regexp_matches(customer_name, '(?is)a.i')"
    ),
    "fn_concat": "SELECT customer_id, customer_name || ' <' || email || '>' AS Label FROM bank_customers",
    "join_geography": f"SELECT customer_id, city_name, state_name FROM ({GEOGRAPHY_SQL}) g",
    "join_anti_orphans": (
        "SELECT account_id, customer_id FROM accounts a WHERE customer_id IS NULL OR NOT EXISTS "
        "(SELECT 1 FROM bank_customers c WHERE c.customer_id = a.customer_id)"
    ),
    "join_customer_account": (
        "SELECT c.customer_id, a.account_id, c.customer_name, a.account_type "
        "FROM accounts a JOIN bank_customers c ON a.customer_id = c.customer_id"
    ),
    "agg_count": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
        for t in ("states", "cities", "branches", "bank_customers", "accounts", "txn_workbook", "txn_csv_lines", "txn_db")
    ),
    "agg_having": (
        "SELECT transaction_id, count(*) AS DuplicateCount FROM txn_db "
        "GROUP BY transaction_id HAVING count(*) > 1"
    ),
    "agg_conditional_count": (
        "SELECT count(*) AS RecordCount, "
        "count(*) FILTER (WHERE amount IS NULL OR transaction_type IS NULL) AS NullRows FROM txn_db"
    ),
    "union_all": "SELECT account_id FROM txn_workbook UNION ALL SELECT account_id FROM txn_db",
}

DUPLICATE_KEYS_SQL = f"""
SELECT {_whole(_null_tokens('transaction_id'))} AS TransactionID, count(*) AS DuplicateCount
FROM ({UNION_SOURCES_SQL}) u
WHERE {_whole(_null_tokens('transaction_id'))} IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

ROW_COUNTS_SQL = f"""
SELECT 'DimBranch' AS TableName, count(*) AS TotalRecords FROM branches
UNION ALL SELECT 'DimAccount', count(*) FROM accounts
UNION ALL SELECT 'DimCustomer', count(*) FROM bank_customers
UNION ALL SELECT 'FactTransaction', count(*) FROM ({FACT_LOAD_SQL}) f
"""

NULL_PROFILE_SQL = f"""
SELECT 'DimBranch' AS TableName, count(*) AS RecordCount,
  count(*) FILTER (WHERE branch_name IS NULL) AS NullNames FROM branches
UNION ALL SELECT 'DimAccount', count(*),
  count(*) FILTER (WHERE account_type IS NULL OR status IS NULL) FROM accounts
UNION ALL SELECT 'DimCustomer', count(*),
  count(*) FILTER (WHERE customer_name IS NULL OR email IS NULL) FROM bank_customers
UNION ALL SELECT 'FactTransaction', count(*),
  count(*) FILTER (WHERE Amount IS NULL OR TransactionType IS NULL) FROM ({FACT_LOAD_SQL}) f
"""

ORPHANS_SQL = f"""
SELECT 'Missing AccountID' AS Issue, t.AccountID FROM ({FACT_TRANSFORM_SQL}) t
WHERE t.AccountID NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
UNION ALL
SELECT 'Missing CustomerID', a.customer_id FROM accounts a
WHERE a.customer_id IS NULL
   OR a.customer_id NOT IN (SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL)
"""

DATE_FORMATS_SQL = f"""
WITH r AS (
  SELECT source,
    CASE WHEN typed_date IS NOT NULL THEN 'typed'
         ELSE {date_rule_sql(_null_tokens('transaction_date'))} END AS Format,
    CASE WHEN typed_date IS NOT NULL THEN strftime(typed_date, '%Y-%m-%d %H:%M:%S')
         ELSE {_null_tokens('transaction_date')} END AS raw,
    COALESCE(typed_date, {parse_date_sql(_null_tokens('transaction_date'))}) AS parsed
  FROM ({EXTRACTED_SQL}) e WHERE NOT corrupt
)
SELECT source AS Source, Format, count(*) AS RowCount,
  CASE WHEN Format <> 'missing' THEN min(raw) END AS SampleRaw,
  CASE WHEN Format <> 'missing' THEN arg_min(parsed, raw) END AS SampleParsed
FROM r GROUP BY source, Format
"""

CONSTRAINTS_SQL = f"""
WITH r AS (
  SELECT {_whole(_null_tokens('transaction_id'))} AS tid,
    {_null_tokens('account_id')} AS acct_t, {_null_tokens('branch_id')} AS branch_t,
    {_null_tokens('amount')} AS amount_t, {_null_tokens('transaction_type')} AS ttype
  FROM ({UNION_SOURCES_SQL}) u
)
SELECT 'not_null' AS Rule, 'TransactionID' AS ColumnName, count(*) FILTER (WHERE tid IS NULL) AS Violations FROM r
UNION ALL SELECT 'unique', 'TransactionID', count(tid) - count(DISTINCT tid) FROM r
UNION ALL SELECT 'not_integer', 'AccountID', count(*) FILTER (WHERE acct_t IS NOT NULL AND {_whole('acct_t')} IS NULL) FROM r
UNION ALL SELECT 'not_integer', 'BranchID', count(*) FILTER (WHERE branch_t IS NOT NULL AND {_whole('branch_t')} IS NULL) FROM r
UNION ALL SELECT 'not_numeric', 'Amount', count(*) FILTER (WHERE amount_t IS NOT NULL AND NOT regexp_full_match(amount_t, '-?[0-9]+(\\.[0-9]+)?')) FROM r
UNION ALL SELECT 'overflow', 'Amount', count(*) FILTER (WHERE regexp_full_match(amount_t, '-?[0-9]+(\\.[0-9]+)?') AND {_money('amount_t')} IS NULL) FROM r
UNION ALL SELECT 'max_length', 'TransactionType', count(*) FILTER (WHERE length(ttype) > 50) FROM r
"""


ACCOUNT_DAILY_BALANCE_SQL = f"""
WITH d AS (
  SELECT f.AccountID, CAST(f.TransactionDate AS DATE) AS Date, sum({_CHANGE}) AS DayChange
  FROM ({FACT_LOAD_SQL}) f GROUP BY 1, 2)
SELECT d.AccountID, d.Date, d.DayChange,
  a.balance - (SELECT sum(e.DayChange) FROM d e WHERE e.AccountID = d.AccountID AND e.Date <= d.Date)
FROM d JOIN accounts a ON a.account_id = d.AccountID
"""

TRANSACTION_MART_SQL = f"""
SELECT f.TransactionID, f.TransactionDate, f.Amount, f.TransactionType, f.AccountID, a.AccountType,
  a.Status, a.CustomerID, c.CustomerName, c.CityName, c.StateName, f.BranchID, b.branch_name
FROM ({FACT_LOAD_SQL}) f
JOIN ({DIM_ACCOUNT_SQL}) a ON a.AccountID = f.AccountID
JOIN branches b ON b.branch_id = f.BranchID
LEFT JOIN ({DIM_CUSTOMER_SQL}) c ON c.CustomerID = a.CustomerID
"""

SOURCE_CONFLICTS_SQL = f"""
WITH first AS (
  SELECT tid, source, money FROM ({_RANKED}) r WHERE NOT corrupt AND tid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tid, source ORDER BY rn) = 1)
SELECT tid, max(money) FILTER (WHERE source = 'workbook'), max(money) FILTER (WHERE source = 'csv'),
  max(money) FILTER (WHERE source = 'database')
FROM first GROUP BY tid HAVING count(DISTINCT money) > 1
"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        **SIMPLE_SQL,
        "replace_column": PARSED_DB_SQL,
        "drop_invalid_dates": VALID_DATE_DB_SQL,
        "filter_date_range": DATE_RANGE_DB_SQL,
        "fn_upper": f"SELECT customer_id, {_upper('customer_name')} AS NameUpper FROM bank_customers",
        "fn_parse_timestamp": PARSED_DATE_TEXTS_SQL,
        "fn_to_date": TRANSACTION_DAY_SQL,
        "fn_coerce_types": COERCED_CSV_SQL,
        "fn_null_default": ACCOUNT_CHANGE_SUM_SQL,
        "fn_money_arithmetic": NEW_BALANCE_SQL,
        "fn_conform_types": CONFORMED_AMOUNT_SQL,
        "join_foreign_keys": FOREIGN_KEY_STATUS_SQL,
        "join_account_fact": ACCOUNT_FACT_SQL,
        "etl_dim_branch": DIM_BRANCH_SQL,
        "etl_dim_account": DIM_ACCOUNT_SQL,
        "etl_dim_customer": DIM_CUSTOMER_SQL,
        "etl_fact_transform": FACT_TRANSFORM_SQL,
        "etl_fact_load": FACT_LOAD_SQL,
        "fact_rejects": FACT_REJECTS_SQL,
        "agg_load_metrics": LOAD_METRICS_SQL,
        "agg_by_day": DB_DAILY_TOTALS_SQL,
        "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
        "union_sources": UNION_SOURCES_SQL,
        "scan_csv": SCAN_CSV_SQL,
        "dq_row_counts": ROW_COUNTS_SQL,
        "dq_null_profile": NULL_PROFILE_SQL,
        "dq_duplicate_keys": DUPLICATE_KEYS_SQL,
        "dq_orphans": ORPHANS_SQL,
        "dq_date_formats": DATE_FORMATS_SQL,
        "dq_constraints": CONSTRAINTS_SQL,
        "report_daily_transaction": DAILY_TRANSACTIONS_SQL,
        "sql_table_function": DAILY_TRANSACTIONS_SQL,
        "report_balance_per_customer": BALANCE_PER_CUSTOMER_SQL,
        "report_account_ledger": ACCOUNT_LEDGER_SQL,
        "report_balance_all_customers": BALANCE_ALL_CUSTOMERS_SQL,
        "cte_customer_transactions": CUSTOMER_TRANSACTIONS_SQL,
        "agg_multi_key": MULTI_KEY_BALANCE_SQL,
        "signed_amount": SIGNED_AMOUNT_SQL,
        "report_account_daily_balance": ACCOUNT_DAILY_BALANCE_SQL,
        "etl_transaction_mart": TRANSACTION_MART_SQL,
        "dq_source_conflicts": SOURCE_CONFLICTS_SQL,
        "report_rejects_by_source": REJECTS_BY_SOURCE_SQL,
        "report_monthly_account_activity": MONTHLY_ACCOUNT_ACTIVITY_SQL,
        "etl_full_refresh": f"""
SELECT 'DimBranch' AS TableName, count(*) AS RowsLoaded, 0 AS RowsRejected FROM branches
UNION ALL SELECT 'DimAccount', count(*), 0 FROM accounts
UNION ALL SELECT 'DimCustomer', count(*), 0 FROM bank_customers
UNION ALL SELECT 'FactTransaction', count(*) FILTER (WHERE reject_reason IS NULL),
  count(*) FILTER (WHERE reject_reason IS NOT NULL) FROM ({TAGGED_SQL}) x
""",
        "scan_warehouse": DIM_ACCOUNT_SQL,
        "sink_full_refresh": DIM_BRANCH_SQL,
        "sink_with_rejects": STAGING_REJECTS_SQL,
        "scan_excel": (
            "SELECT file_name, row_num, transaction_id, account_id, transaction_date, amount, "
            "transaction_type, branch_id FROM txn_workbook"
        ),
    }

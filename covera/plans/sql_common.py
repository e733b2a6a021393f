"""Shared SQL fragments for the DuckDB SQL that states what a job returns.

The statements are DuckDB SQL over the raw tables registered as views under
their own names; tests run them next to the Spark jobs and compare results.
"""

# yyyymmdd integer to DATE, null for sentinels and impossible dates.
def sql_date(expr: str) -> str:
    return (f"(CASE WHEN {expr} BETWEEN 10000101 AND 99991231 "
            f"THEN try_strptime(CAST({expr} AS VARCHAR), '%Y%m%d')::DATE END)")


CURRENT_POLICIES = f"""
pol_clean AS (
  SELECT DISTINCT trim(policy_id) AS policy_id, trim(client_id) AS client_id,
         trim(agent_id) AS agent_id, trim(company) AS company, trim(line) AS line,
         upper(trim(product)) AS product, trim(status) AS status,
         CAST(version AS BIGINT) AS version,
         {sql_date('start')} AS start_date, {sql_date('status_date')} AS status_date,
         {sql_date('expiry')} AS expiry_date, {sql_date('next_bill')} AS next_bill_date
  FROM policies),
cur AS (
  SELECT p.* FROM pol_clean p
  JOIN (SELECT policy_id, max(version) AS version FROM pol_clean GROUP BY policy_id) m
    USING (policy_id, version)),
cur1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id
      ORDER BY status, client_id, agent_id, company, line, product, start_date,
               status_date, expiry_date, next_bill_date) AS _rn FROM cur) WHERE _rn = 1)
"""

CLIENTS = f"""
hold_valid AS (SELECT DISTINCT * FROM holders WHERE valid = 1),
hold_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(client_id)
      ORDER BY birth DESC, surname DESC, given_name DESC, client_type DESC, sex DESC,
               marital DESC, occupation DESC, region DESC, death DESC) AS _rn
    FROM hold_valid) WHERE _rn = 1),
clients AS (
  SELECT trim(client_id) AS client_id, trim(client_type) AS client_type,
         CASE WHEN coalesce(trim(given_name), '') = '' THEN trim(surname)
              ELSE trim(given_name) || ' ' || trim(surname) END AS full_name,
         upper(nullif(trim(sex), '')) AS sex, nullif(trim(marital), '') AS marital,
         occupation, upper(nullif(trim(region), '')) AS region,
         {sql_date('birth')} AS birth_date, {sql_date('death')} AS death_date,
         death = 99999999 AS alive,
         CASE WHEN {sql_date('birth')} IS NOT NULL THEN birth END AS birth_int
  FROM hold_best)
"""

PREMIUMS = """
prem AS (
  SELECT DISTINCT ON (txn_id) txn_id, trim(policy_id) AS policy_id, effective, amount
  FROM payments
  WHERE trim(account_code) = 'LP' AND account_type = 'S' AND txn_code = 'B522')
"""

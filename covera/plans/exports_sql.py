"""DuckDB SQL for the export round trips."""

from covera.plans.sql_common import CURRENT_POLICIES

EXPORT_SCORED_CSV_SQL = f"WITH {CURRENT_POLICIES} SELECT policy_id, product, status, start_date FROM cur"

POLICIES_TO_DOCUMENTS_SQL = f"""
WITH {CURRENT_POLICIES},
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY product, status,
        client_id, agent_id, company, line, start_date, status_date, expiry_date, next_bill_date) AS rn
      FROM cur) WHERE rn = 1),
c AS (SELECT DISTINCT trim(policy_id) AS policy_id, trim(cover_code) AS cover_code, version,
             sum_insured, premium FROM covers WHERE valid = 1)
SELECT p.policy_id, p.client_id, p.product, p.status, c.cover_code, c.sum_insured, c.premium
FROM p LEFT JOIN c USING (policy_id)
"""

"""DuckDB SQL stating what the ingest jobs and marts return.

Each constant is a complete statement over the raw tables registered as views
under their own names; tests compare the Spark jobs with them.
"""

from covera.plans.sql_common import CLIENTS, CURRENT_POLICIES, PREMIUMS, sql_date

# Current-state policy table.
POLICY_CURRENT_SNAPSHOT_SQL = f"""
WITH {CURRENT_POLICIES}
SELECT policy_id, client_id, agent_id, company, line, product, status, version,
       start_date, status_date, expiry_date, next_bill_date FROM cur
"""

# Client dimension after the upsert.
INGEST_HOLDERS_SQL = f"""
WITH {CLIENTS}
SELECT client_id, client_type, full_name, sex, marital, occupation, region,
       birth_date, death_date, alive FROM clients
"""

# Clean ledger, one row per txn_id of good rows.
INGEST_PAYMENTS_SQL = f"""
SELECT DISTINCT ON (txn_id) txn_id, trim(policy_id) AS policy_id, trim(account_code) AS account_code,
       account_type, txn_code, {sql_date('effective')} AS effective, amount, posted,
       (trim(account_code) = 'LP' AND account_type = 'S' AND txn_code = 'B522') AS is_premium
FROM payments
WHERE amount IS NOT NULL AND {sql_date('effective')} IS NOT NULL
  AND coalesce(trim(policy_id), '') <> ''
"""

PAYMENT_DEFAULTS_SQL = f"""
WITH {CURRENT_POLICIES}, {PREMIUMS},
inst AS (SELECT DISTINCT trim(policy_id) AS policy_id, period_from, period_to, frequency
         FROM instalments WHERE period_from < 20250101),
base AS (SELECT i.*, c.client_id, c.product FROM inst i JOIN cur1 c USING (policy_id)),
flag AS (
  SELECT b.*, CASE WHEN EXISTS (SELECT 1 FROM prem p WHERE p.policy_id = b.policy_id
                AND p.effective >= b.period_from AND p.effective < b.period_to)
              THEN 0 ELSE 1 END AS default_payment,
         CAST((2025 - year({sql_date('b.period_from')})) * 12
              + (1 - month({sql_date('b.period_from')})) AS INTEGER) AS months_ago
  FROM base b)
SELECT client_id, policy_id, product, {sql_date('period_from')} AS period_from,
       {sql_date('period_to')} AS period_to, frequency,
       CAST(default_payment AS INTEGER) AS default_payment,
       CAST(CASE frequency WHEN '12' THEN (default_payment = 1 AND months_ago <= 2)
                           WHEN '26' THEN (default_payment = 1 AND months_ago <= 6)
                           WHEN '01' THEN (default_payment = 1 AND months_ago <= 12) END
            AS INTEGER) AS recent_default,
       months_ago
FROM flag
"""

CUSTOMER_ENGAGEMENT_SQL = f"""
WITH pd AS ({PAYMENT_DEFAULTS_SQL}),
{CURRENT_POLICIES},
cl AS (SELECT DISTINCT ON (claim_id) claim_id, trim(policy_id) AS policy_id,
              upper(trim(status)) AS status FROM claims),
cp AS (SELECT DISTINCT client_id, policy_id FROM pd),
agg AS (SELECT client_id, count(DISTINCT product) AS n_products,
               count(DISTINCT policy_id) AS n_policies,
               coalesce(sum(default_payment), 0) AS total_defaults,
               coalesce(sum(recent_default), 0) AS recent_defaults,
               count(*) AS n_instalments
        FROM pd GROUP BY client_id),
clm AS (SELECT cp.client_id, count_if(cl.status = 'AL') AS approved_claims,
               count_if(cl.status IN ('BT', 'CL')) AS cancelled_claims
        FROM cp JOIN cl USING (policy_id) GROUP BY cp.client_id),
st AS (SELECT cp.client_id, max(c.start_date) AS last_start, min(c.start_date) AS first_start
       FROM cp JOIN cur1 c USING (policy_id) GROUP BY cp.client_id),
s AS (
  SELECT agg.*, coalesce(clm.approved_claims, 0) AS approved_claims,
         coalesce(clm.cancelled_claims, 0) AS cancelled_claims,
         CAST(total_defaults AS DOUBLE) / n_instalments AS default_rate,
         st.last_start, st.first_start
  FROM agg LEFT JOIN clm USING (client_id) LEFT JOIN st USING (client_id)),
s2 AS (SELECT *, 5 * n_products + 4 * n_policies + 3 * approved_claims - 3 * cancelled_claims
                 - 3 * default_rate AS score FROM s)
SELECT client_id, n_products, n_policies, CAST(total_defaults AS BIGINT) AS total_defaults,
       CAST(recent_defaults AS BIGINT) AS recent_defaults, n_instalments, default_rate,
       CAST(approved_claims AS BIGINT) AS approved_claims,
       CAST(cancelled_claims AS BIGINT) AS cancelled_claims, CAST(score AS DOUBLE) AS score,
       100.0 * coalesce(percent_rank() OVER (ORDER BY score), 0) AS percent_rank,
       CAST(CASE WHEN DATE '2025-01-01' - last_start <= 1000 THEN 1 ELSE 0 END AS INTEGER)
         AS recent_purchase,
       CAST(2025 - year(first_start) AS INTEGER) AS years_on_file,
       CAST(2025 - year(first_start) AS DOUBLE) / n_policies AS purchase_frequency
FROM s2
"""

CHURN_MART_SQL = f"""
WITH {CURRENT_POLICIES}, {CLIENTS}, {PREMIUMS},
owned AS (SELECT DISTINCT client_id, policy_id FROM cur),
ages AS (SELECT o.client_id, min(l.entry_age) AS entry_age
         FROM owned o JOIN lives l ON trim(l.policy_id) = o.policy_id
          AND trim(l.client_id) = o.client_id AND trim(l.life_no) = '01'
         GROUP BY o.client_id),
paid AS (SELECT o.client_id, sum(p.amount) AS amount_paid
         FROM owned o JOIN prem p USING (policy_id) GROUP BY o.client_id),
st AS (SELECT client_id, max(CASE WHEN status = 'IF' THEN 1 ELSE 0 END) AS in_force,
              min(start_date) AS first_start FROM cur GROUP BY client_id)
SELECT c.client_id, c.sex, c.marital, c.occupation, c.region,
       CAST(a.entry_age AS INTEGER) AS entry_age,
       CASE WHEN a.entry_age BETWEEN 0 AND 20 THEN 'young age'
            WHEN a.entry_age BETWEEN 21 AND 50 THEN 'working age group'
            WHEN a.entry_age BETWEEN 51 AND 60 THEN 'old age'
            WHEN a.entry_age > 60 THEN 'retired group' END AS entry_age_band,
       CAST(p.amount_paid AS DECIMAL(27,2)) AS amount_paid,
       CASE WHEN p.amount_paid >= 0 AND p.amount_paid <= 100000 THEN 'low value'
            WHEN p.amount_paid > 100000 AND p.amount_paid <= 1000000 THEN 'medium value'
            WHEN p.amount_paid > 1000000 THEN 'high value' END AS amount_band,
       CAST(1 - st.in_force AS INTEGER) AS churn,
       CAST(CASE WHEN DATE '2025-01-01' - st.first_start < 0 THEN 10
                 ELSE DATE '2025-01-01' - st.first_start END AS INTEGER) AS elapsed_days
FROM clients c JOIN ages a USING (client_id) JOIN paid p USING (client_id)
JOIN st USING (client_id)
WHERE c.alive
"""

NET_PROFIT_SQL = f"""
WITH {CURRENT_POLICIES}, {CLIENTS}, {PREMIUMS},
owned AS (SELECT DISTINCT client_id, policy_id FROM cur),
paid AS (SELECT o.client_id, sum(p.amount) AS premium FROM owned o JOIN prem p USING (policy_id)
         GROUP BY o.client_id),
cl AS (SELECT DISTINCT ON (claim_id) claim_id, trim(policy_id) AS policy_id, amount FROM claims),
cp AS (SELECT o.client_id, sum(cl.amount) AS claims_paid FROM owned o JOIN cl USING (policy_id)
       GROUP BY o.client_id)
SELECT c.client_id, CAST(p.premium AS DECIMAL(27,2)) AS premium,
       CAST(coalesce(cp.claims_paid, 0) AS DECIMAL(27,2)) AS claims_paid,
       CAST(p.premium - coalesce(cp.claims_paid, 0) AS DECIMAL(28,2)) AS net_profit
FROM clients c JOIN paid p USING (client_id) LEFT JOIN cp USING (client_id)
WHERE c.client_type = 'P'
"""

_OWNER = f"""
owner AS (SELECT client_id, sex, marital,
    CASE WHEN floor((20250101 - birth_int) / 10000) < 0 THEN NULL
         WHEN floor((20250101 - birth_int) / 10000) <= 14 THEN 'child'
         WHEN floor((20250101 - birth_int) / 10000) <= 24 THEN 'youth'
         WHEN floor((20250101 - birth_int) / 10000) <= 64 THEN 'adult'
         WHEN birth_int IS NOT NULL THEN 'senior' END AS life_stage
  FROM clients),
quarters AS (SELECT client_id,
    count(DISTINCT CASE WHEN quarter(start_date) = 1 THEN policy_id END) AS q1,
    count(DISTINCT CASE WHEN quarter(start_date) = 2 THEN policy_id END) AS q2,
    count(DISTINCT CASE WHEN quarter(start_date) = 3 THEN policy_id END) AS q3,
    count(DISTINCT CASE WHEN quarter(start_date) = 4 THEN policy_id END) AS q4
  FROM cur GROUP BY client_id)
"""

LAPSE_LIFE_MART_SQL = f"""
WITH {CURRENT_POLICIES}, {CLIENTS}, {_OWNER},
ml AS (SELECT trim(policy_id) AS policy_id, version, entry_age, smoking, bmi, trim(client_id) AS cid
       FROM lives WHERE trim(life_no) = '01'),
ml1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY policy_id
          ORDER BY version DESC, cid) AS rn FROM ml) WHERE rn = 1),
fr AS (SELECT * FROM (SELECT trim(policy_id) AS policy_id, frequency,
          row_number() OVER (PARTITION BY trim(policy_id) ORDER BY period_from DESC,
                             frequency DESC NULLS FIRST) AS rn FROM instalments) WHERE rn = 1)
SELECT p.policy_id, p.product, fr.frequency, CAST(ml1.entry_age AS INTEGER) AS entry_age,
       CASE WHEN upper(trim(ml1.smoking)) = 'Y' THEN 1 WHEN upper(trim(ml1.smoking)) = 'N' THEN 0 END
         AS smoker,
       CASE WHEN ml1.bmi IS NULL OR ml1.bmi = 0 THEN NULL WHEN ml1.bmi < 18.5 THEN 'under'
            WHEN ml1.bmi < 25 THEN 'normal' WHEN ml1.bmi < 30 THEN 'over' ELSE 'obese' END AS bmi_band,
       o.sex, o.marital, o.life_stage,
       coalesce(q.q1, 0) AS q1, coalesce(q.q2, 0) AS q2, coalesce(q.q3, 0) AS q3,
       coalesce(q.q4, 0) AS q4,
       CASE WHEN p.status = 'LA' THEN 1 ELSE 0 END AS lapsed
FROM cur1 p LEFT JOIN fr USING (policy_id) LEFT JOIN ml1 USING (policy_id)
LEFT JOIN owner o ON o.client_id = p.client_id LEFT JOIN quarters q ON q.client_id = p.client_id
WHERE p.line = 'LIFE'
"""

DECODE_POLICY_ATTRIBUTES_SQL = f"""
WITH {CURRENT_POLICIES},
codes_e AS (SELECT DISTINCT upper(trim(domain)) AS domain, upper(trim(code)) AS code,
                   trim(company) AS company, trim(description) AS description
            FROM codes WHERE trim(language) = 'E')
SELECT p.policy_id, p.version, p.product, pr.description AS product_desc, p.status,
       st.description AS status_desc
FROM cur p
LEFT JOIN codes_e pr ON pr.domain = 'PRODUCT' AND pr.code = upper(trim(p.product))
  AND pr.company = p.company
LEFT JOIN codes_e st ON st.domain = 'STATUS' AND st.code = upper(trim(p.status))
  AND st.company = p.company
"""

LAPSE_GENERAL_MART_SQL = f"""
WITH {CURRENT_POLICIES}, {CLIENTS}, {_OWNER},
codes_e AS (SELECT DISTINCT upper(trim(domain)) AS domain, upper(trim(code)) AS code,
                   trim(company) AS company, trim(description) AS description
            FROM codes WHERE trim(language) = 'E'),
cl AS (SELECT DISTINCT ON (claim_id) claim_id, trim(policy_id) AS policy_id,
              upper(trim(status)) AS status, effective, amount FROM claims),
cla AS (SELECT policy_id, count(*) AS n_claims, count_if(status = 'AL') AS approved_claims,
               sum(amount) AS claims_amount, min(effective) AS first_claim FROM cl GROUP BY 1),
cv AS (SELECT DISTINCT * FROM covers WHERE valid = 1),
cva AS (SELECT trim(policy_id) AS policy_id, count(*) AS n_covers, sum(sum_insured) AS sum_insured,
               sum(premium) AS premium FROM cv GROUP BY 1)
SELECT p.policy_id, p.product, pr.description AS product_desc,
       coalesce(cla.n_claims, 0) AS n_claims, coalesce(cla.approved_claims, 0) AS approved_claims,
       CAST(coalesce(cla.claims_amount, 0) AS DECIMAL(27,2)) AS claims_amount,
       coalesce(cva.n_covers, 0) AS n_covers,
       CAST(coalesce(cva.sum_insured, 0) AS DECIMAL(27,2)) AS sum_insured,
       CAST(coalesce(cva.premium, 0) AS DECIMAL(27,2)) AS premium,
       CAST({sql_date('cla.first_claim')} - p.start_date AS INTEGER) AS days_to_first_claim,
       CAST(DATE '2025-01-01' - p.start_date AS INTEGER) AS tenure_days,
       o.sex, o.life_stage, CASE WHEN p.status = 'LA' THEN 1 ELSE 0 END AS lapsed
FROM cur1 p
LEFT JOIN codes_e pr ON pr.domain = 'PRODUCT' AND pr.code = p.product AND pr.company = p.company
LEFT JOIN cla USING (policy_id) LEFT JOIN cva USING (policy_id)
LEFT JOIN owner o ON o.client_id = p.client_id
WHERE p.line = 'PNC'
"""

PROPENSITY_MART_SQL = f"""
WITH {CURRENT_POLICIES}, {CLIENTS}, {_OWNER},
owned AS (SELECT DISTINCT client_id, policy_id, product FROM cur),
h AS (SELECT client_id, count(DISTINCT product) AS n_products, count(DISTINCT policy_id) AS n_policies
      FROM owned GROUP BY 1),
op AS (SELECT DISTINCT client_id, policy_id FROM owned),
cv AS (SELECT DISTINCT * FROM covers WHERE valid = 1),
cva AS (SELECT op.client_id, count(*) AS n_covers, sum(cv.premium) AS premium
        FROM op JOIN cv ON trim(cv.policy_id) = op.policy_id GROUP BY 1),
cl AS (SELECT DISTINCT ON (claim_id) claim_id, trim(policy_id) AS policy_id, amount FROM claims),
cla AS (SELECT op.client_id, count(*) AS n_claims, sum(cl.amount) AS claims_amount
        FROM op JOIN cl USING (policy_id) GROUP BY 1)
SELECT h.client_id, h.n_policies, coalesce(cva.n_covers, 0) AS n_covers,
       CAST(coalesce(cva.premium, 0) AS DECIMAL(27,2)) AS premium,
       coalesce(cla.n_claims, 0) AS n_claims,
       CAST(coalesce(cla.claims_amount, 0) AS DECIMAL(27,2)) AS claims_amount,
       coalesce(q.q1, 0) AS q1, coalesce(q.q2, 0) AS q2, coalesce(q.q3, 0) AS q3,
       coalesce(q.q4, 0) AS q4, o.life_stage, o.sex, h.n_products,
       CASE WHEN h.n_products > 1 THEN 1 ELSE 0 END AS multi_product
FROM h JOIN clients c USING (client_id) LEFT JOIN cva USING (client_id)
LEFT JOIN cla USING (client_id) LEFT JOIN quarters q USING (client_id)
LEFT JOIN owner o USING (client_id)
"""

AGENT_CHURN_MART_SQL = f"""
WITH {CURRENT_POLICIES}, {CLIENTS}, {PREMIUMS},
sold AS (SELECT agent_id, policy_id, max(CASE WHEN status = 'IF' THEN 1 ELSE 0 END) AS is_if
         FROM cur WHERE agent_id IS NOT NULL GROUP BY 1, 2),
claimed AS (SELECT DISTINCT trim(policy_id) AS policy_id FROM claims),
paid AS (SELECT policy_id, sum(amount) AS paid FROM prem GROUP BY 1),
bk AS (SELECT s.agent_id, count(*) AS n_policies, sum(s.is_if) AS in_force,
              count(c.policy_id) AS policies_with_claims, sum(p.paid) AS premium_collected
       FROM sold s LEFT JOIN claimed c USING (policy_id) LEFT JOIN paid p USING (policy_id)
       GROUP BY 1),
cm AS (SELECT trim(agent_id) AS agent_id, sum(amount) AS commission FROM commissions GROUP BY 1)
SELECT trim(a.agent_id) AS agent_id, trim(a.agent_type) AS agent_type, trim(a.level) AS level,
       trim(a.commission_class) AS commission_class, trim(a.pay_method) AS pay_method,
       coalesce(bk.n_policies, 0) AS n_policies, coalesce(bk.in_force, 0) AS in_force,
       coalesce(bk.policies_with_claims, 0) AS policies_with_claims,
       CAST(coalesce(bk.premium_collected, 0) AS DECIMAL(27,2)) AS premium_collected,
       CAST(coalesce(cm.commission, 0) AS DECIMAL(27,2)) AS commission,
       CAST(floor((20250101 - h.birth_int) / 10000) AS INTEGER) AS age,
       CAST(abs(CASE WHEN a.terminated = 99999999 THEN DATE '2025-01-01'
                     ELSE {sql_date('a.terminated')} END - {sql_date('a.appointed')}) AS INTEGER)
         AS tenure_days,
       CASE WHEN a.terminated <> 99999999 THEN 1 ELSE 0 END AS churned
FROM agents a LEFT JOIN bk ON bk.agent_id = trim(a.agent_id)
LEFT JOIN cm ON cm.agent_id = trim(a.agent_id)
LEFT JOIN clients h ON h.client_id = trim(a.client_id)
"""

HOLDER_PAYMENT_FEATURES_SQL = f"""
WITH {CURRENT_POLICIES}, ledger AS ({INGEST_PAYMENTS_SQL}),
own AS (SELECT policy_id, min(client_id) AS client_id FROM cur GROUP BY 1),
r AS (SELECT o.client_id, l.policy_id, l.effective, CAST(l.amount AS DOUBLE) AS amount
      FROM ledger l JOIN own o USING (policy_id) WHERE l.is_premium),
d AS (SELECT client_id, max(s) AS F_day_max_sum FROM
        (SELECT client_id, effective, sum(amount) AS s FROM r GROUP BY 1, 2) GROUP BY 1)
SELECT r.client_id, count(amount) AS F_amount_count, sum(amount) AS F_amount_sum,
       avg(amount) AS F_amount_mean, min(amount) AS F_amount_min, max(amount) AS F_amount_max,
       stddev_samp(amount) AS F_amount_std, quantile_cont(amount, 0.5) AS F_amount_median,
       count(DISTINCT policy_id) AS F_policy_nunique, count(DISTINCT effective) AS F_days_nunique,
       any_value(d.F_day_max_sum) AS F_day_max_sum,
       list_sort(list(DISTINCT strftime(effective, '%Y-%m'))) AS F_months
FROM r JOIN d USING (client_id) GROUP BY r.client_id
"""

GEO_ENRICH_HOLDERS_SQL = f"""
WITH {CLIENTS}
SELECT c.client_id, c.region, p.province, p.latitude, p.longitude, p.population
FROM clients c LEFT JOIN places p ON upper(trim(p.place)) = upper(trim(c.region))
"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
WITH {CURRENT_POLICIES}, {CLIENTS},
cnt AS (SELECT c.region, p.product, count(DISTINCT p.policy_id) AS n_policies
        FROM cur1 p LEFT JOIN clients c USING (client_id) WHERE p.status = 'IF' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY n_policies DESC, product) AS rank
      FROM cnt)
SELECT region, CAST(rank AS INTEGER) AS rank, product, n_policies FROM r WHERE rank <= 3
"""

STATUS_VALUE_COUNTS_SQL = f"""
WITH {CURRENT_POLICIES},
a AS (SELECT product, status, count(*) AS n FROM cur1 GROUP BY 1, 2)
SELECT product, status, n, n / sum(n) OVER (PARTITION BY product) AS share FROM a
UNION ALL
SELECT '*' AS product, status, count(*) AS n, count(*) / (SELECT count(*) FROM cur1) AS share
FROM cur1 GROUP BY status
"""

PAYMENT_STREAM_DAILY_SQL = f"""
WITH p AS (SELECT DISTINCT ON (txn_id) txn_id, trim(policy_id) AS policy_id,
                  {sql_date('effective')} AS pay_date, amount
           FROM payments WHERE trim(account_code) = 'LP' AND account_type = 'S' AND txn_code = 'B522'
             AND effective <> 0 AND amount IS NOT NULL)
SELECT policy_id, pay_date, count(DISTINCT txn_id) AS n_payments,
       CAST(sum(amount) AS DECIMAL(27,2)) AS total_amount
FROM p WHERE pay_date IS NOT NULL GROUP BY 1, 2
"""

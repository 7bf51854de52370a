-- Scenario totals applied to each customer's latest valid snapshot, in thousands of won.
WITH RECURSIVE d AS (SELECT doc::JSON AS j FROM encoding_docs WHERE model_version = 'risk_gbt_v2'),
k AS (SELECT j, json_keys(j -> 'BAS_YH') AS codes FROM d),
e AS (
  SELECT codes[i] AS code, (j -> 'BAS_YH') ->> codes[i] AS label, i AS pos
  FROM k, LATERAL (SELECT unnest(range(1, len(codes) + 1)) AS i)
), dict AS (
  SELECT label, CAST(arg_max(code, pos) AS INTEGER) AS code FROM e GROUP BY label
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, quarter_order ORDER BY loaded_at DESC) AS rn
    FROM quarter_snapshots) WHERE rn = 1
), valid AS (
  SELECT * FROM cur
  WHERE BAS_YH IS NOT NULL AND AGE IS NOT NULL AND SEX_CD IS NOT NULL AND MBR_RK IS NOT NULL
    AND TOT_USE_AM IS NOT NULL AND CRDSL_USE_AM IS NOT NULL AND CNF_USE_AM IS NOT NULL
    AND INTERIOR_AM IS NOT NULL AND INSUHOS_AM IS NOT NULL AND OFFEDU_AM IS NOT NULL
    AND TRVLEC_AM IS NOT NULL AND FSBZ_AM IS NOT NULL AND SVCARC_AM IS NOT NULL AND DIST_AM IS NOT NULL
    AND PLSANIT_AM IS NOT NULL AND CLOTHGDS_AM IS NOT NULL AND AUTO_AM IS NOT NULL
    AND salary IS NOT NULL AND balance IS NOT NULL AND loan_type IS NOT NULL
    AND principal_amount IS NOT NULL AND remaining_principal IS NOT NULL AND interest_rate IS NOT NULL
    AND interest_type IS NOT NULL AND repayment_method IS NOT NULL AND is_completed IS NOT NULL
    AND quarter_order IS NOT NULL
),
base AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY quarter_order DESC) = 1
), sums AS (
  SELECT customer_id, scenario_id,
         coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS income_total,
         coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS expense_total
  FROM scenario_changes GROUP BY customer_id, scenario_id
), applied AS (
  SELECT b.*, s.scenario_id, coalesce(s.scenario_id, -2147483648) AS sid,
         CAST(b.salary + coalesce(s.income_total, 0) * 0.001 AS DECIMAL(18,4)) AS new_salary,
         CAST(b.TOT_USE_AM + coalesce(s.expense_total, 0) * 0.001 AS DECIMAL(18,4)) AS new_TOT_USE_AM
  FROM base b LEFT JOIN sums s ON s.customer_id = b.customer_id
), variants AS (
  SELECT a.*, v.variant FROM applied a JOIN (VALUES (0), (1)) v(variant) ON true
), wide AS (
  SELECT a.customer_id AS cid, a.sid, a.variant,
         CAST(coalesce(dict.code, -1) AS FLOAT) AS BAS_YH,
         CAST(coalesce(CAST(a.AGE AS DOUBLE), 0) AS FLOAT) AS AGE,
         CAST(coalesce(CAST(a.SEX_CD AS DOUBLE), 0) AS FLOAT) AS SEX_CD,
         CAST(coalesce(CAST(a.MBR_RK AS DOUBLE), 0) AS FLOAT) AS MBR_RK,
         CAST(coalesce(CAST(CASE WHEN a.variant = 1 THEN a.new_TOT_USE_AM ELSE a.TOT_USE_AM END AS DOUBLE), 0) AS FLOAT) AS TOT_USE_AM,
         CAST(coalesce(CAST(a.CRDSL_USE_AM AS DOUBLE), 0) AS FLOAT) AS CRDSL_USE_AM,
         CAST(coalesce(CAST(a.CNF_USE_AM AS DOUBLE), 0) AS FLOAT) AS CNF_USE_AM,
         CAST(coalesce(CAST(a.INTERIOR_AM AS DOUBLE), 0) AS FLOAT) AS INTERIOR_AM,
         CAST(coalesce(CAST(a.INSUHOS_AM AS DOUBLE), 0) AS FLOAT) AS INSUHOS_AM,
         CAST(coalesce(CAST(a.OFFEDU_AM AS DOUBLE), 0) AS FLOAT) AS OFFEDU_AM,
         CAST(coalesce(CAST(a.TRVLEC_AM AS DOUBLE), 0) AS FLOAT) AS TRVLEC_AM,
         CAST(coalesce(CAST(a.FSBZ_AM AS DOUBLE), 0) AS FLOAT) AS FSBZ_AM,
         CAST(coalesce(CAST(a.SVCARC_AM AS DOUBLE), 0) AS FLOAT) AS SVCARC_AM,
         CAST(coalesce(CAST(a.DIST_AM AS DOUBLE), 0) AS FLOAT) AS DIST_AM,
         CAST(coalesce(CAST(a.PLSANIT_AM AS DOUBLE), 0) AS FLOAT) AS PLSANIT_AM,
         CAST(coalesce(CAST(a.CLOTHGDS_AM AS DOUBLE), 0) AS FLOAT) AS CLOTHGDS_AM,
         CAST(coalesce(CAST(a.AUTO_AM AS DOUBLE), 0) AS FLOAT) AS AUTO_AM,
         CAST(coalesce(CAST(CASE WHEN a.variant = 1 THEN a.new_salary ELSE a.salary END AS DOUBLE), 0) AS FLOAT) AS salary,
         CAST(coalesce(CAST(a.balance AS DOUBLE), 0) AS FLOAT) AS balance,
         CAST(coalesce(CAST(a.loan_type AS DOUBLE), 0) AS FLOAT) AS loan_type,
         CAST(coalesce(CAST(a.principal_amount AS DOUBLE), 0) AS FLOAT) AS principal_amount,
         CAST(coalesce(CAST(a.remaining_principal AS DOUBLE), 0) AS FLOAT) AS remaining_principal,
         CAST(coalesce(CAST(a.interest_rate AS DOUBLE), 0) AS FLOAT) AS interest_rate,
         CAST(coalesce(CAST(a.interest_type AS DOUBLE), 0) AS FLOAT) AS interest_type,
         CAST(coalesce(CAST(a.repayment_method AS DOUBLE), 0) AS FLOAT) AS repayment_method,
         CAST(coalesce(CAST(a.is_completed AS DOUBLE), 0) AS FLOAT) AS is_completed,
         CAST(coalesce(CAST(a.quarter_order AS DOUBLE), 0) AS FLOAT) AS quarter_order,
         CAST(coalesce(CAST(a.salary_diff AS DOUBLE), 0) AS FLOAT) AS salary_diff,
         CAST(coalesce(CAST(a.salary_pct_change AS DOUBLE), 0) AS FLOAT) AS salary_pct_change,
         CAST(coalesce(CAST(a.balance_diff AS DOUBLE), 0) AS FLOAT) AS balance_diff,
         CAST(coalesce(CAST(a.balance_pct_change AS DOUBLE), 0) AS FLOAT) AS balance_pct_change,
         CAST(coalesce(CAST(a.principal_amount_diff AS DOUBLE), 0) AS FLOAT) AS principal_amount_diff,
         CAST(coalesce(CAST(a.principal_amount_pct_change AS DOUBLE), 0) AS FLOAT) AS principal_amount_pct_change,
         CAST(coalesce(CAST(a.remaining_principal_diff AS DOUBLE), 0) AS FLOAT) AS remaining_principal_diff,
         CAST(coalesce(CAST(a.remaining_principal_pct_change AS DOUBLE), 0) AS FLOAT) AS remaining_principal_pct_change
  FROM variants a LEFT JOIN dict ON dict.label = a.BAS_YH
), feat AS (
  SELECT cid, sid, variant, name, v FROM wide UNPIVOT (v FOR name IN (BAS_YH, AGE, SEX_CD, MBR_RK, TOT_USE_AM, CRDSL_USE_AM, CNF_USE_AM, INTERIOR_AM, INSUHOS_AM, OFFEDU_AM, TRVLEC_AM, FSBZ_AM, SVCARC_AM, DIST_AM, PLSANIT_AM, CLOTHGDS_AM, AUTO_AM, salary, balance, loan_type, principal_amount, remaining_principal, interest_rate, interest_type, repayment_method, is_completed, quarter_order, salary_diff, salary_pct_change, balance_diff, balance_pct_change, principal_amount_diff, principal_amount_pct_change, remaining_principal_diff, remaining_principal_pct_change))
), nodes AS (
  SELECT DISTINCT tree, node, feature, threshold, yes, no, leaf
  FROM model_trees WHERE model_version = 'risk_gbt_v2'
), walk(cid, sid, variant, tree, node) AS (
  SELECT w.cid, w.sid, w.variant, n.tree, n.node FROM wide w JOIN nodes n ON n.node = 0
  UNION ALL
  SELECT w.cid, w.sid, w.variant, w.tree, CASE WHEN f.v < n.threshold THEN n.yes ELSE n.no END
  FROM walk w
  JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NOT NULL
  JOIN feat f ON f.cid = w.cid AND f.sid = w.sid AND f.variant = w.variant AND f.name = n.feature
), scores AS (
  SELECT w.cid, w.sid,
         CAST(printf('%.4f', 1 / (1 + exp(-sum(n.leaf) FILTER (WHERE w.variant = 0)))) AS DOUBLE) AS base_risk_score,
         CAST(printf('%.4f', 1 / (1 + exp(-sum(n.leaf) FILTER (WHERE w.variant = 1)))) AS DOUBLE) AS simulated_risk_score
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NULL
  GROUP BY w.cid, w.sid
), delta AS (
  SELECT a.customer_id, a.scenario_id, a.quarter_order, s.base_risk_score, s.simulated_risk_score,
         s.simulated_risk_score - s.base_risk_score AS delta
  FROM applied a JOIN scores s ON s.cid = a.customer_id AND s.sid = a.sid
)
SELECT customer_id, quarter_order, scenario_id, new_salary, new_TOT_USE_AM FROM applied

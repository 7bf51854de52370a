-- Reason code, ratio percent and explanation of each risk_gbt_v2 prediction.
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
wide AS (
  SELECT v.customer_id AS cid, v.quarter_order AS qo,
         CAST(coalesce(dict.code, -1) AS FLOAT) AS BAS_YH,
         CAST(coalesce(CAST(AGE AS DOUBLE), 0) AS FLOAT) AS AGE,
         CAST(coalesce(CAST(SEX_CD AS DOUBLE), 0) AS FLOAT) AS SEX_CD,
         CAST(coalesce(CAST(MBR_RK AS DOUBLE), 0) AS FLOAT) AS MBR_RK,
         CAST(coalesce(CAST(TOT_USE_AM AS DOUBLE), 0) AS FLOAT) AS TOT_USE_AM,
         CAST(coalesce(CAST(CRDSL_USE_AM AS DOUBLE), 0) AS FLOAT) AS CRDSL_USE_AM,
         CAST(coalesce(CAST(CNF_USE_AM AS DOUBLE), 0) AS FLOAT) AS CNF_USE_AM,
         CAST(coalesce(CAST(INTERIOR_AM AS DOUBLE), 0) AS FLOAT) AS INTERIOR_AM,
         CAST(coalesce(CAST(INSUHOS_AM AS DOUBLE), 0) AS FLOAT) AS INSUHOS_AM,
         CAST(coalesce(CAST(OFFEDU_AM AS DOUBLE), 0) AS FLOAT) AS OFFEDU_AM,
         CAST(coalesce(CAST(TRVLEC_AM AS DOUBLE), 0) AS FLOAT) AS TRVLEC_AM,
         CAST(coalesce(CAST(FSBZ_AM AS DOUBLE), 0) AS FLOAT) AS FSBZ_AM,
         CAST(coalesce(CAST(SVCARC_AM AS DOUBLE), 0) AS FLOAT) AS SVCARC_AM,
         CAST(coalesce(CAST(DIST_AM AS DOUBLE), 0) AS FLOAT) AS DIST_AM,
         CAST(coalesce(CAST(PLSANIT_AM AS DOUBLE), 0) AS FLOAT) AS PLSANIT_AM,
         CAST(coalesce(CAST(CLOTHGDS_AM AS DOUBLE), 0) AS FLOAT) AS CLOTHGDS_AM,
         CAST(coalesce(CAST(AUTO_AM AS DOUBLE), 0) AS FLOAT) AS AUTO_AM,
         CAST(coalesce(CAST(salary AS DOUBLE), 0) AS FLOAT) AS salary,
         CAST(coalesce(CAST(balance AS DOUBLE), 0) AS FLOAT) AS balance,
         CAST(coalesce(CAST(loan_type AS DOUBLE), 0) AS FLOAT) AS loan_type,
         CAST(coalesce(CAST(principal_amount AS DOUBLE), 0) AS FLOAT) AS principal_amount,
         CAST(coalesce(CAST(remaining_principal AS DOUBLE), 0) AS FLOAT) AS remaining_principal,
         CAST(coalesce(CAST(interest_rate AS DOUBLE), 0) AS FLOAT) AS interest_rate,
         CAST(coalesce(CAST(interest_type AS DOUBLE), 0) AS FLOAT) AS interest_type,
         CAST(coalesce(CAST(repayment_method AS DOUBLE), 0) AS FLOAT) AS repayment_method,
         CAST(coalesce(CAST(is_completed AS DOUBLE), 0) AS FLOAT) AS is_completed,
         CAST(coalesce(CAST(quarter_order AS DOUBLE), 0) AS FLOAT) AS quarter_order,
         CAST(coalesce(CAST(salary_diff AS DOUBLE), 0) AS FLOAT) AS salary_diff,
         CAST(coalesce(CAST(salary_pct_change AS DOUBLE), 0) AS FLOAT) AS salary_pct_change,
         CAST(coalesce(CAST(balance_diff AS DOUBLE), 0) AS FLOAT) AS balance_diff,
         CAST(coalesce(CAST(balance_pct_change AS DOUBLE), 0) AS FLOAT) AS balance_pct_change,
         CAST(coalesce(CAST(principal_amount_diff AS DOUBLE), 0) AS FLOAT) AS principal_amount_diff,
         CAST(coalesce(CAST(principal_amount_pct_change AS DOUBLE), 0) AS FLOAT) AS principal_amount_pct_change,
         CAST(coalesce(CAST(remaining_principal_diff AS DOUBLE), 0) AS FLOAT) AS remaining_principal_diff,
         CAST(coalesce(CAST(remaining_principal_pct_change AS DOUBLE), 0) AS FLOAT) AS remaining_principal_pct_change
  FROM valid v LEFT JOIN dict ON dict.label = v.BAS_YH
), feat AS (
  SELECT cid, qo, name, v
  FROM wide UNPIVOT (v FOR name IN (BAS_YH, AGE, SEX_CD, MBR_RK, TOT_USE_AM, CRDSL_USE_AM, CNF_USE_AM, INTERIOR_AM, INSUHOS_AM, OFFEDU_AM, TRVLEC_AM, FSBZ_AM, SVCARC_AM, DIST_AM, PLSANIT_AM, CLOTHGDS_AM, AUTO_AM, salary, balance, loan_type, principal_amount, remaining_principal, interest_rate, interest_type, repayment_method, is_completed, quarter_order, salary_diff, salary_pct_change, balance_diff, balance_pct_change, principal_amount_diff, principal_amount_pct_change, remaining_principal_diff, remaining_principal_pct_change))
), nodes AS (
  SELECT DISTINCT tree, node, feature, threshold, yes, no, leaf
  FROM model_trees WHERE model_version = 'risk_gbt_v2'
), walk(cid, qo, tree, node) AS (
  SELECT w.cid, w.qo, n.tree, n.node
  FROM wide w JOIN nodes n ON n.node = 0
  UNION ALL
  SELECT w.cid, w.qo, w.tree, CASE WHEN f.v < n.threshold THEN n.yes ELSE n.no END
  FROM walk w
  JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NOT NULL
  JOIN feat f ON f.cid = w.cid AND f.qo = w.qo AND f.name = n.feature
), margins AS (
  SELECT w.cid AS customer_id, w.qo AS quarter_order, sum(n.leaf) AS margin
  FROM walk w JOIN nodes n ON n.tree = w.tree AND n.node = w.node AND n.feature IS NULL
  GROUP BY w.cid, w.qo
), preds AS (
  SELECT v.customer_id, v.quarter_order, v.BAS_YH,
         CAST(printf('%.4f', 1 / (1 + exp(-m.margin))) AS DOUBLE) AS delinquency_probability,
         CASE WHEN 1 / (1 + exp(-m.margin)) > 0.88 THEN 1 ELSE 0 END AS delinquency_label,
         0.88 AS threshold, 'risk_gbt_v2' AS model_version,
         CASE WHEN CAST(v.salary AS DOUBLE) = 0 THEN 0.0
              ELSE CAST(printf('%.2f', CAST(v.TOT_USE_AM AS DOUBLE) / CAST(v.salary AS DOUBLE)) AS DOUBLE)
         END AS spending_ratio,
         v.balance, v.salary
  FROM margins m JOIN valid v ON v.customer_id = m.customer_id AND v.quarter_order = m.quarter_order
), reasons AS (
  SELECT *, CAST(printf('%.0f', spending_ratio * 100) AS INTEGER) AS ratio_pct,
         CASE WHEN delinquency_label = 0 THEN 'LOW_RISK' WHEN spending_ratio > 0.5 THEN 'HIGH_SPENDING'
              WHEN balance < salary THEN 'LOW_LIQUIDITY' ELSE 'MODERATE_RISK' END AS reason
  FROM preds
), explained AS (
  SELECT *, CASE reason
    WHEN 'LOW_RISK' THEN 'LOW_RISK: the score is at or below the threshold; spending is ' || ratio_pct || '% of salary.'
    WHEN 'HIGH_SPENDING' THEN 'HIGH_SPENDING: the score is above the threshold and spending is ' || ratio_pct || '% of salary, more than half.'
    WHEN 'LOW_LIQUIDITY' THEN 'LOW_LIQUIDITY: the score is above the threshold and the deposit balance is below salary.'
    ELSE 'MODERATE_RISK: the score is above the threshold; spending is at most half of salary and the balance covers salary.'
  END AS explanation
  FROM reasons
)
SELECT customer_id, quarter_order, reason, ratio_pct, explanation FROM explained

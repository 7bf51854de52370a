-- Every stored model version against observed delinquency at threshold 0.88, with exact ROC AUC.
WITH RECURSIVE d AS (SELECT model_version, doc::JSON AS j FROM encoding_docs),
k AS (SELECT model_version, j, json_keys(j -> 'BAS_YH') AS codes FROM d),
e AS (
  SELECT model_version, codes[i] AS code, (j -> 'BAS_YH') ->> codes[i] AS label, i AS pos
  FROM k, LATERAL (SELECT unnest(range(1, len(codes) + 1)) AS i)
), dict AS (
  SELECT model_version, label, CAST(arg_max(code, pos) AS INTEGER) AS code FROM e GROUP BY model_version, label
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
), versions AS (
  SELECT DISTINCT model_version FROM model_trees
), wide AS (
  SELECT m.model_version AS mv, v.customer_id AS cid, v.quarter_order AS qo, v.is_delinquent AS y,
         CAST(coalesce(dict.code, -1) AS FLOAT) AS BAS_YH,
         CAST(coalesce(CAST(v.AGE AS DOUBLE), 0) AS FLOAT) AS AGE,
         CAST(coalesce(CAST(v.SEX_CD AS DOUBLE), 0) AS FLOAT) AS SEX_CD,
         CAST(coalesce(CAST(v.MBR_RK AS DOUBLE), 0) AS FLOAT) AS MBR_RK,
         CAST(coalesce(CAST(v.TOT_USE_AM AS DOUBLE), 0) AS FLOAT) AS TOT_USE_AM,
         CAST(coalesce(CAST(v.CRDSL_USE_AM AS DOUBLE), 0) AS FLOAT) AS CRDSL_USE_AM,
         CAST(coalesce(CAST(v.CNF_USE_AM AS DOUBLE), 0) AS FLOAT) AS CNF_USE_AM,
         CAST(coalesce(CAST(v.INTERIOR_AM AS DOUBLE), 0) AS FLOAT) AS INTERIOR_AM,
         CAST(coalesce(CAST(v.INSUHOS_AM AS DOUBLE), 0) AS FLOAT) AS INSUHOS_AM,
         CAST(coalesce(CAST(v.OFFEDU_AM AS DOUBLE), 0) AS FLOAT) AS OFFEDU_AM,
         CAST(coalesce(CAST(v.TRVLEC_AM AS DOUBLE), 0) AS FLOAT) AS TRVLEC_AM,
         CAST(coalesce(CAST(v.FSBZ_AM AS DOUBLE), 0) AS FLOAT) AS FSBZ_AM,
         CAST(coalesce(CAST(v.SVCARC_AM AS DOUBLE), 0) AS FLOAT) AS SVCARC_AM,
         CAST(coalesce(CAST(v.DIST_AM AS DOUBLE), 0) AS FLOAT) AS DIST_AM,
         CAST(coalesce(CAST(v.PLSANIT_AM AS DOUBLE), 0) AS FLOAT) AS PLSANIT_AM,
         CAST(coalesce(CAST(v.CLOTHGDS_AM AS DOUBLE), 0) AS FLOAT) AS CLOTHGDS_AM,
         CAST(coalesce(CAST(v.AUTO_AM AS DOUBLE), 0) AS FLOAT) AS AUTO_AM,
         CAST(coalesce(CAST(v.salary AS DOUBLE), 0) AS FLOAT) AS salary,
         CAST(coalesce(CAST(v.balance AS DOUBLE), 0) AS FLOAT) AS balance,
         CAST(coalesce(CAST(v.loan_type AS DOUBLE), 0) AS FLOAT) AS loan_type,
         CAST(coalesce(CAST(v.principal_amount AS DOUBLE), 0) AS FLOAT) AS principal_amount,
         CAST(coalesce(CAST(v.remaining_principal AS DOUBLE), 0) AS FLOAT) AS remaining_principal,
         CAST(coalesce(CAST(v.interest_rate AS DOUBLE), 0) AS FLOAT) AS interest_rate,
         CAST(coalesce(CAST(v.interest_type AS DOUBLE), 0) AS FLOAT) AS interest_type,
         CAST(coalesce(CAST(v.repayment_method AS DOUBLE), 0) AS FLOAT) AS repayment_method,
         CAST(coalesce(CAST(v.is_completed AS DOUBLE), 0) AS FLOAT) AS is_completed,
         CAST(coalesce(CAST(v.quarter_order AS DOUBLE), 0) AS FLOAT) AS quarter_order,
         CAST(coalesce(CAST(v.salary_diff AS DOUBLE), 0) AS FLOAT) AS salary_diff,
         CAST(coalesce(CAST(v.salary_pct_change AS DOUBLE), 0) AS FLOAT) AS salary_pct_change,
         CAST(coalesce(CAST(v.balance_diff AS DOUBLE), 0) AS FLOAT) AS balance_diff,
         CAST(coalesce(CAST(v.balance_pct_change AS DOUBLE), 0) AS FLOAT) AS balance_pct_change,
         CAST(coalesce(CAST(v.principal_amount_diff AS DOUBLE), 0) AS FLOAT) AS principal_amount_diff,
         CAST(coalesce(CAST(v.principal_amount_pct_change AS DOUBLE), 0) AS FLOAT) AS principal_amount_pct_change,
         CAST(coalesce(CAST(v.remaining_principal_diff AS DOUBLE), 0) AS FLOAT) AS remaining_principal_diff,
         CAST(coalesce(CAST(v.remaining_principal_pct_change AS DOUBLE), 0) AS FLOAT) AS remaining_principal_pct_change
  FROM valid v JOIN versions m ON true
  LEFT JOIN dict ON dict.model_version = m.model_version AND dict.label = v.BAS_YH
  WHERE v.is_delinquent IS NOT NULL
), feat AS (
  SELECT mv, cid, qo, name, v FROM wide UNPIVOT (v FOR name IN (BAS_YH, AGE, SEX_CD, MBR_RK, TOT_USE_AM, CRDSL_USE_AM, CNF_USE_AM, INTERIOR_AM, INSUHOS_AM, OFFEDU_AM, TRVLEC_AM, FSBZ_AM, SVCARC_AM, DIST_AM, PLSANIT_AM, CLOTHGDS_AM, AUTO_AM, salary, balance, loan_type, principal_amount, remaining_principal, interest_rate, interest_type, repayment_method, is_completed, quarter_order, salary_diff, salary_pct_change, balance_diff, balance_pct_change, principal_amount_diff, principal_amount_pct_change, remaining_principal_diff, remaining_principal_pct_change))
), nodes AS (
  SELECT DISTINCT model_version AS mv, tree, node, feature, threshold, yes, no, leaf FROM model_trees
), walk(mv, cid, qo, tree, node) AS (
  SELECT w.mv, w.cid, w.qo, n.tree, n.node FROM wide w JOIN nodes n ON n.mv = w.mv AND n.node = 0
  UNION ALL
  SELECT w.mv, w.cid, w.qo, w.tree, CASE WHEN f.v < n.threshold THEN n.yes ELSE n.no END
  FROM walk w
  JOIN nodes n ON n.mv = w.mv AND n.tree = w.tree AND n.node = w.node AND n.feature IS NOT NULL
  JOIN feat f ON f.mv = w.mv AND f.cid = w.cid AND f.qo = w.qo AND f.name = n.feature
), scored AS (
  SELECT w.mv, w.cid, w.qo, 1 / (1 + exp(-sum(n.leaf))) AS p
  FROM walk w JOIN nodes n ON n.mv = w.mv AND n.tree = w.tree AND n.node = w.node AND n.feature IS NULL
  GROUP BY w.mv, w.cid, w.qo
), labelled AS (
  SELECT s.mv, s.p, w.y FROM scored s JOIN wide w ON w.mv = s.mv AND w.cid = s.cid AND w.qo = s.qo
), per_score AS (
  SELECT mv, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
  FROM labelled GROUP BY mv, p
), cumulative AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY mv ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS neg_below
  FROM per_score
), auc AS (
  SELECT mv, sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) AS auc,
         sum(pos) AS p_total, sum(neg) AS n_total
  FROM cumulative GROUP BY mv
), counts AS (
  SELECT mv, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS positives,
         count(*) FILTER (WHERE p > 0.88) AS flagged,
         count(*) FILTER (WHERE p > 0.88 AND y = 1) AS true_positives
  FROM labelled GROUP BY mv
)
SELECT c.mv AS model_version, c.rows, c.positives, c.flagged, c.true_positives,
       CASE WHEN c.flagged > 0 THEN c.true_positives / c.flagged END AS precision,
       CASE WHEN c.positives > 0 THEN c.true_positives / c.positives END AS recall,
       CASE WHEN a.p_total > 0 AND a.n_total > 0 THEN a.auc END AS auc
FROM counts c JOIN auc a ON a.mv = c.mv

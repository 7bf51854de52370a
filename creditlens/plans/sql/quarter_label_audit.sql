-- Quarter labels of valid current snapshots that a model version's dictionary does not code.
WITH d AS (SELECT model_version, doc::JSON AS j FROM encoding_docs),
k AS (SELECT model_version, j, json_keys(j -> 'BAS_YH') AS codes FROM d),
coded AS (
  SELECT DISTINCT model_version, (j -> 'BAS_YH') ->> codes[i] AS label
  FROM k, LATERAL (SELECT unnest(range(1, len(codes) + 1)) AS i)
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
), labels AS (
  SELECT BAS_YH AS label, count(*) AS snapshots, count(DISTINCT customer_id) AS customers
  FROM valid GROUP BY BAS_YH
)
SELECT v.model_version, l.label, l.snapshots, l.customers
FROM (SELECT DISTINCT model_version FROM encoding_docs) v JOIN labels l ON true
WHERE NOT EXISTS (SELECT 1 FROM coded c WHERE c.model_version = v.model_version AND c.label = l.label)

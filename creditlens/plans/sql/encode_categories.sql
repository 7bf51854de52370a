-- Quarter labels of valid current snapshots as risk_gbt_v2 dictionary codes; unseen or null gives -1.
WITH d AS (SELECT doc::JSON AS j FROM encoding_docs WHERE model_version = 'risk_gbt_v2'),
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
)
SELECT v.customer_id, v.quarter_order, coalesce(dict.code, -1) AS BAS_YH_code
FROM valid v LEFT JOIN dict ON dict.label = v.BAS_YH

-- Validation of current snapshots: required fields that are null, in schema order.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, quarter_order ORDER BY loaded_at DESC) AS rn
    FROM quarter_snapshots) WHERE rn = 1
), checked AS (
  SELECT customer_id, quarter_order,
    list_filter([
      CASE WHEN BAS_YH IS NULL THEN 'BAS_YH' END, CASE WHEN AGE IS NULL THEN 'AGE' END,
      CASE WHEN SEX_CD IS NULL THEN 'SEX_CD' END, CASE WHEN MBR_RK IS NULL THEN 'MBR_RK' END,
      CASE WHEN TOT_USE_AM IS NULL THEN 'TOT_USE_AM' END, CASE WHEN CRDSL_USE_AM IS NULL THEN 'CRDSL_USE_AM' END,
      CASE WHEN CNF_USE_AM IS NULL THEN 'CNF_USE_AM' END, CASE WHEN INTERIOR_AM IS NULL THEN 'INTERIOR_AM' END,
      CASE WHEN INSUHOS_AM IS NULL THEN 'INSUHOS_AM' END, CASE WHEN OFFEDU_AM IS NULL THEN 'OFFEDU_AM' END,
      CASE WHEN TRVLEC_AM IS NULL THEN 'TRVLEC_AM' END, CASE WHEN FSBZ_AM IS NULL THEN 'FSBZ_AM' END,
      CASE WHEN SVCARC_AM IS NULL THEN 'SVCARC_AM' END, CASE WHEN DIST_AM IS NULL THEN 'DIST_AM' END,
      CASE WHEN PLSANIT_AM IS NULL THEN 'PLSANIT_AM' END, CASE WHEN CLOTHGDS_AM IS NULL THEN 'CLOTHGDS_AM' END,
      CASE WHEN AUTO_AM IS NULL THEN 'AUTO_AM' END, CASE WHEN salary IS NULL THEN 'salary' END,
      CASE WHEN balance IS NULL THEN 'balance' END, CASE WHEN loan_type IS NULL THEN 'loan_type' END,
      CASE WHEN principal_amount IS NULL THEN 'principal_amount' END,
      CASE WHEN remaining_principal IS NULL THEN 'remaining_principal' END,
      CASE WHEN interest_rate IS NULL THEN 'interest_rate' END,
      CASE WHEN interest_type IS NULL THEN 'interest_type' END,
      CASE WHEN repayment_method IS NULL THEN 'repayment_method' END,
      CASE WHEN is_completed IS NULL THEN 'is_completed' END,
      CASE WHEN quarter_order IS NULL THEN 'quarter_order' END
    ], lambda x: x IS NOT NULL) AS errors,
    coalesce(salary_diff, 0) AS salary_diff
  FROM cur
)
SELECT customer_id, quarter_order, len(errors) = 0 AS valid, errors,
       CAST(salary_diff AS DECIMAL(18,4)) AS salary_diff
FROM checked

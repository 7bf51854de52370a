-- Quarterly spending fields (thousands of won) from counted current transactions.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM card_txns
  ) WHERE rn = 1
), c AS (
  SELECT customer_id, amount, pay_kind, upper(trim(category)) AS cat, timezone('UTC', txn_ts) AS t
  FROM cur WHERE status IS NULL OR status <> 'CANCELLED'
)
SELECT customer_id,
       CAST((year(t) - 2021) * 4 + quarter(t) AS INTEGER) AS quarter_order,
       CAST(year(t) AS VARCHAR) || 'Q' || CAST(quarter(t) AS VARCHAR) AS BAS_YH,
       CAST(sum(amount) / 1000 AS DECIMAL(18,4)) AS TOT_USE_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_kind = 'CRDSL'), 0) / 1000 AS DECIMAL(18,4)) AS CRDSL_USE_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE pay_kind = 'CNF'), 0) / 1000 AS DECIMAL(18,4)) AS CNF_USE_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'INTERIOR'), 0) / 1000 AS DECIMAL(18,4)) AS INTERIOR_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'INSUHOS'), 0) / 1000 AS DECIMAL(18,4)) AS INSUHOS_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'OFFEDU'), 0) / 1000 AS DECIMAL(18,4)) AS OFFEDU_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'TRVLEC'), 0) / 1000 AS DECIMAL(18,4)) AS TRVLEC_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'FSBZ'), 0) / 1000 AS DECIMAL(18,4)) AS FSBZ_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'SVCARC'), 0) / 1000 AS DECIMAL(18,4)) AS SVCARC_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'DIST'), 0) / 1000 AS DECIMAL(18,4)) AS DIST_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'PLSANIT'), 0) / 1000 AS DECIMAL(18,4)) AS PLSANIT_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'CLOTHGDS'), 0) / 1000 AS DECIMAL(18,4)) AS CLOTHGDS_AM,
       CAST(coalesce(sum(amount) FILTER (WHERE cat = 'AUTO'), 0) / 1000 AS DECIMAL(18,4)) AS AUTO_AM
FROM c
GROUP BY 1, 2, 3

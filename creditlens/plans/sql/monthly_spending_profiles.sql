-- Monthly spending profiles of borrowers: nine category sums in won, income and peer group.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM card_txns
  ) WHERE rn = 1
), c AS (
  SELECT customer_id, amount, upper(trim(category)) AS cat,
         strftime(timezone('UTC', txn_ts), '%Y-%m') AS month
  FROM cur WHERE status IS NULL OR status <> 'CANCELLED'
), m AS (
  SELECT customer_id, month,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'INTERIOR'), 0) AS DECIMAL(18,4)) AS interior_am,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'INSUHOS'), 0) AS DECIMAL(18,4)) AS insuhos_am,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'OFFEDU'), 0) AS DECIMAL(18,4)) AS offedu_am,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'TRVLEC'), 0) AS DECIMAL(18,4)) AS trvlec_am,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'FSBZ'), 0) AS DECIMAL(18,4)) AS fsbz_am,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'SVCARC'), 0) AS DECIMAL(18,4)) AS svcarc_am,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'PLSANIT'), 0) AS DECIMAL(18,4)) AS plsanit_am,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'CLOTHGDS'), 0) AS DECIMAL(18,4)) AS clothgds_am,
    CAST(coalesce(sum(amount) FILTER (WHERE cat = 'AUTO'), 0) AS DECIMAL(18,4)) AS auto_am
  FROM c GROUP BY customer_id, month
)
SELECT m.customer_id, m.month, b.peer_group, interior_am, insuhos_am, offedu_am, trvlec_am, fsbz_am,
       svcarc_am, plsanit_am, clothgds_am, auto_am, b.monthly_income AS income
FROM m JOIN borrowers b ON b.customer_id = m.customer_id

-- The ten highest-spending borrowers of each peer group in 2024-12.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM card_txns
  ) WHERE rn = 1
), c AS (
  SELECT customer_id, amount, upper(trim(category)) AS cat
  FROM cur
  WHERE (status IS NULL OR status <> 'CANCELLED')
    AND strftime(timezone('UTC', txn_ts), '%Y-%m') = '2024-12'
), t AS (
  SELECT c.customer_id, b.peer_group,
         CAST(coalesce(sum(amount) FILTER (WHERE cat IN ('INTERIOR', 'INSUHOS', 'OFFEDU', 'TRVLEC', 'FSBZ',
              'SVCARC', 'PLSANIT', 'CLOTHGDS', 'AUTO')), 0) AS DECIMAL(18,4)) AS total
  FROM c JOIN borrowers b ON b.customer_id = c.customer_id
  WHERE b.peer_group IS NOT NULL
  GROUP BY c.customer_id, b.peer_group
)
SELECT peer_group, CAST(row_number() OVER (PARTITION BY peer_group ORDER BY total DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total
FROM t QUALIFY rank <= 10

-- Current transactions: the latest delivery per txn_id, month of purchase in UTC.
SELECT txn_id, customer_id, txn_ts, ingest_ts, amount, category, status,
       strftime(timezone('UTC', txn_ts), '%Y-%m') AS month
FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM card_txns
) WHERE rn = 1

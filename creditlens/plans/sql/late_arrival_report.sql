-- Card spending that arrived after its purchase quarter closed, per purchase quarter.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM card_txns
  ) WHERE rn = 1
), c AS (
  SELECT amount, timezone('UTC', txn_ts) AS t, timezone('UTC', ingest_ts) AS i,
         epoch_us(ingest_ts) - epoch_us(txn_ts) AS delay_us
  FROM cur
), k AS (
  SELECT *, CAST((year(t) - 2021) * 4 + quarter(t) AS INTEGER) AS quarter_order,
         i >= date_trunc('quarter', t) + INTERVAL 3 MONTH AS late
  FROM c
)
SELECT quarter_order, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE late), 0) AS DECIMAL(18,4)) AS late_amount,
       CAST(max(floor(delay_us / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM k GROUP BY quarter_order

-- Current snapshots: the latest load per customer and quarter (copies are identical).
SELECT customer_id, quarter_order, BAS_YH, TOT_USE_AM, balance, salary, is_delinquent, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, quarter_order ORDER BY loaded_at DESC) AS rn
  FROM quarter_snapshots
) WHERE rn = 1

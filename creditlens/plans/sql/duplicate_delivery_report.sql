-- Repeated and re-sent card deliveries per purchase month.
WITH d AS (
  SELECT strftime(timezone('UTC', txn_ts), '%Y-%m') AS month, txn_id, ingest_ts,
         count(*) AS n, any_value(coalesce(status, '<null>')) AS s
  FROM card_txns GROUP BY 1, 2, 3
), t AS (
  SELECT month, txn_id, sum(n) AS rows, count(*) AS ingests, count(DISTINCT s) AS statuses
  FROM d GROUP BY 1, 2
)
SELECT month, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS distinct_txns,
       CAST(sum(rows) - sum(ingests) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE ingests > 1) AS resent_ids,
       count(*) FILTER (WHERE statuses > 1) AS changed_status
FROM t GROUP BY month

-- Monthly total spending per profile and its share of income, half-even to 2 places.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM card_txns
  ) WHERE rn = 1
), c AS (
  SELECT customer_id, amount, upper(trim(category)) AS cat,
         strftime(timezone('UTC', txn_ts), '%Y-%m') AS month
  FROM cur WHERE status IS NULL OR status <> 'CANCELLED'
), p AS (
  SELECT c.customer_id, c.month, b.monthly_income AS income,
         CAST(coalesce(sum(amount) FILTER (WHERE cat IN ('INTERIOR', 'INSUHOS', 'OFFEDU', 'TRVLEC', 'FSBZ',
              'SVCARC', 'PLSANIT', 'CLOTHGDS', 'AUTO')), 0) AS DECIMAL(18,4)) AS total
  FROM c JOIN borrowers b ON b.customer_id = c.customer_id
  GROUP BY c.customer_id, c.month, b.monthly_income
), q AS (
  -- total * 100 / income on scaled integers, then half-even on the remainder
  SELECT *, abs(CAST(total * 10000 AS HUGEINT)) * 100 AS n, CAST(income * 10000 AS HUGEINT) AS d FROM p
)
SELECT customer_id, month, total,
       CASE WHEN income IS NULL OR income = 0 THEN CAST(0 AS DECIMAL(18,2))
            ELSE CAST(sign(total) * (
                   n // d + CASE WHEN 2 * (n % d) > d THEN 1
                                 WHEN 2 * (n % d) = d THEN (n // d) % 2 ELSE 0 END) / 100.0 AS DECIMAL(18,2))
       END AS spending_ratio,
       income IS NULL AS has_missing
FROM q

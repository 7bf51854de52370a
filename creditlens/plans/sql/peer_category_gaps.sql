-- Per-category percentage gap against the published peer amount, where that amount is positive.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingest_ts DESC) AS rn FROM card_txns
  ) WHERE rn = 1
), c AS (
  SELECT customer_id, amount, upper(trim(category)) AS cat,
         strftime(timezone('UTC', txn_ts), '%Y-%m') AS month
  FROM cur WHERE status IS NULL OR status <> 'CANCELLED'
), cats AS (
  SELECT * FROM (VALUES ('interior_am', 'INTERIOR', 1), ('insuhos_am', 'INSUHOS', 2),
    ('offedu_am', 'OFFEDU', 3), ('trvlec_am', 'TRVLEC', 4), ('fsbz_am', 'FSBZ', 5),
    ('svcarc_am', 'SVCARC', 6), ('plsanit_am', 'PLSANIT', 7), ('clothgds_am', 'CLOTHGDS', 8),
    ('auto_am', 'AUTO', 9)) v(category, card, ordinal)
), months AS (
  SELECT DISTINCT c.customer_id, c.month, b.peer_group, b.monthly_income AS income
  FROM c JOIN borrowers b ON b.customer_id = c.customer_id
), long AS (
  SELECT m.customer_id, m.month, m.peer_group, m.income, k.category, k.ordinal,
         CAST(coalesce((SELECT sum(amount) FROM c WHERE c.customer_id = m.customer_id
                        AND c.month = m.month AND c.cat = k.card), 0) AS DECIMAL(18,4)) AS amount
  FROM months m CROSS JOIN cats k
), peers AS (
  SELECT peer_group, k.category,
         CASE k.category WHEN 'interior_am' THEN interior_am WHEN 'insuhos_am' THEN insuhos_am
           WHEN 'offedu_am' THEN offedu_am WHEN 'trvlec_am' THEN trvlec_am WHEN 'fsbz_am' THEN fsbz_am
           WHEN 'svcarc_am' THEN svcarc_am WHEN 'plsanit_am' THEN plsanit_am
           WHEN 'clothgds_am' THEN clothgds_am ELSE auto_am END AS peer_amount
  FROM peer_averages CROSS JOIN cats k
)
SELECT l.customer_id, l.month, l.category, l.ordinal, l.amount, p.peer_amount,
       (CAST(l.amount AS DOUBLE) - CAST(p.peer_amount AS DOUBLE)) / CAST(p.peer_amount AS DOUBLE) * 100 AS gap_pct
FROM long l JOIN peers p ON p.peer_group = l.peer_group AND p.category = l.category
WHERE p.peer_amount > 0

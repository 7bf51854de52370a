-- For 2024-12: customers per peer group, total-gap direction (NONE without a gap) and top-gap category.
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
), totals AS (
  SELECT customer_id, month, any_value(peer_group) AS peer_group, sum(amount) AS total
  FROM long GROUP BY customer_id, month
), pt AS (
  SELECT peer_group,
         coalesce(interior_am, 0) + coalesce(insuhos_am, 0) + coalesce(offedu_am, 0) + coalesce(trvlec_am, 0)
         + coalesce(fsbz_am, 0) + coalesce(svcarc_am, 0) + coalesce(plsanit_am, 0) + coalesce(clothgds_am, 0)
         + coalesce(auto_am, 0) AS cats_total,
         coalesce(income, 0) AS peer_income
  FROM peer_averages
), joined AS (
  SELECT t.customer_id, t.month, p.peer_group IS NOT NULL AS has_peers, t.total,
         CAST(p.cats_total + p.peer_income AS DECIMAL(18,4)) AS peer_total, p.cats_total
  FROM totals t LEFT JOIN pt p ON p.peer_group = t.peer_group
), gaps AS (
  SELECT *,
         CASE WHEN peer_total > 0 THEN (CAST(total AS DOUBLE) - CAST(peer_total AS DOUBLE)) / CAST(peer_total AS DOUBLE) * 100 END AS gap_pct,
         CASE WHEN cats_total > 0 THEN (CAST(total AS DOUBLE) - CAST(cats_total AS DOUBLE)) / CAST(cats_total AS DOUBLE) * 100 END AS gap_pct_excl_income
  FROM joined
), peers AS (
  SELECT peer_group, k.category,
         CASE k.category WHEN 'interior_am' THEN interior_am WHEN 'insuhos_am' THEN insuhos_am
           WHEN 'offedu_am' THEN offedu_am WHEN 'trvlec_am' THEN trvlec_am WHEN 'fsbz_am' THEN fsbz_am
           WHEN 'svcarc_am' THEN svcarc_am WHEN 'plsanit_am' THEN plsanit_am
           WHEN 'clothgds_am' THEN clothgds_am ELSE auto_am END AS peer_amount
  FROM peer_averages CROSS JOIN cats k
), cat_gaps AS (
  SELECT l.customer_id, l.month, l.category, l.ordinal,
         (CAST(l.amount AS DOUBLE) - CAST(p.peer_amount AS DOUBLE)) / CAST(p.peer_amount AS DOUBLE) * 100 AS gap_pct
  FROM long l JOIN peers p ON p.peer_group = l.peer_group AND p.category = l.category
  WHERE p.peer_amount > 0
), top AS (
  SELECT * FROM cat_gaps
  QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY abs(gap_pct) DESC, ordinal) = 1
)
SELECT t.peer_group, CASE WHEN g.gap_pct IS NULL THEN 'NONE' WHEN g.gap_pct > 0 THEN 'MORE' ELSE 'LESS' END AS direction,
       tp.category AS top_gap_category, count(*) AS customers
FROM totals t
JOIN gaps g ON g.customer_id = t.customer_id AND g.month = t.month
LEFT JOIN top tp ON tp.customer_id = t.customer_id AND tp.month = t.month
WHERE t.month = '2024-12'
GROUP BY 1, 2, 3

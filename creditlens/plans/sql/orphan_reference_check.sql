-- Rows and customers of customer-keyed tables without a borrower record.
WITH ids AS (
  SELECT 'card_txns' AS table_name, customer_id FROM card_txns
  UNION ALL SELECT 'quarter_snapshots', customer_id FROM quarter_snapshots
  UNION ALL SELECT 'loan_accounts', customer_id FROM loan_accounts
  UNION ALL SELECT 'scenario_changes', customer_id FROM scenario_changes
), names AS (
  SELECT * FROM (VALUES ('card_txns'), ('quarter_snapshots'), ('loan_accounts'), ('scenario_changes')) v(table_name)
), orphans AS (
  SELECT table_name, count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_customers
  FROM ids WHERE customer_id NOT IN (SELECT customer_id FROM borrowers WHERE customer_id IS NOT NULL)
  GROUP BY table_name
)
SELECT n.table_name, CAST(coalesce(o.orphan_rows, 0) AS BIGINT) AS orphan_rows,
       CAST(coalesce(o.orphan_customers, 0) AS BIGINT) AS orphan_customers
FROM names n LEFT JOIN orphans o USING (table_name)

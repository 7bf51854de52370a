-- Treatment of every spelling of a scenario change type.
SELECT type, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,4)) AS amount,
       CASE WHEN type = 'income' THEN 'INCOME' WHEN type = 'expense' THEN 'EXPENSE' ELSE 'IGNORED' END AS effect
FROM scenario_changes GROUP BY type

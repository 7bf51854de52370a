-- Income and expense totals per scenario; only exact type matches count.
SELECT customer_id, scenario_id,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'income'), 0) AS DECIMAL(18,4)) AS income_total,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(18,4)) AS expense_total
FROM scenario_changes
GROUP BY customer_id, scenario_id

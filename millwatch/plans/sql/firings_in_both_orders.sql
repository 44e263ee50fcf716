-- uses: scored_in_both_orders
SELECT *, 'OVERHEAT' AS pattern, 'CRITICAL' AS severity, 100 AS threshold, 3 AS consecutive_count
FROM scored_in_both_orders WHERE breach_run = 3
UNION ALL
SELECT *, 'FLATLINE', 'WARNING', value, 10
FROM scored_in_both_orders WHERE repeat_run = 10
UNION ALL
SELECT *, 'SPIKE', 'WARNING', mean + 4 * std_dev, 1
FROM scored_in_both_orders
WHERE count >= 5 AND std_dev > 1e-9 AND (value - mean) / std_dev >= 4 - 1e-9

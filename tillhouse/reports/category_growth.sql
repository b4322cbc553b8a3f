WITH months AS (SELECT category, month_start, coalesce(sum(net), 0) AS amount FROM sold_lines GROUP BY ALL)
SELECT m.*, p.amount AS previous_amount, y.amount AS year_ago_amount,
    CASE WHEN p.amount > 0 THEN (m.amount - p.amount)::DOUBLE / p.amount::DOUBLE END AS month_growth,
    CASE WHEN y.amount > 0 THEN (m.amount - y.amount)::DOUBLE / y.amount::DOUBLE END AS year_growth
FROM months m
LEFT JOIN months p ON p.category = m.category AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category = m.category AND y.month_start = m.month_start - INTERVAL 12 MONTH

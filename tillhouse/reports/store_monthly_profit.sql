WITH sales AS (SELECT store_id, month_start, sum(net) AS net, sum(profit) AS profit FROM sold_lines GROUP BY ALL),
months AS (SELECT *, unnest((SELECT list(DISTINCT month_start) FROM sales)) AS month_start FROM stores),
charged AS (
    SELECT m.store_id, m.month_start, region, coalesce(net, 0) AS amount, coalesce(profit, 0) AS gross_profit,
        coalesce(monthly_rent, 0)::DECIMAL(38, 2) AS rent,
        (
            SELECT coalesce(sum(base_salary), 0)
            FROM employees e
            WHERE e.store_id = m.store_id AND (hire_date IS NULL OR hire_date <= last_day(m.month_start))
        ) AS salaries,
        area_sqm
    FROM months m
    LEFT JOIN sales s ON s.store_id = m.store_id AND s.month_start = m.month_start
)
SELECT * EXCLUDE (area_sqm), gross_profit - rent - salaries AS contribution,
    CASE WHEN area_sqm > 0 THEN amount::DOUBLE / area_sqm END AS amount_per_sqm
FROM charged

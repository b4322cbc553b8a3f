WITH cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month, count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM dated_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(final_amount), 0) AS revenue
FROM dated_orders
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size

WITH calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS d
    UNION
    SELECT order_date FROM dated_orders
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, (dayofweek(d) + 1)::INT AS day_of_week,
    strftime(d, '%a') AS day_name, week(d)::INT AS week_of_year, month(d)::INT AS month,
    strftime(d, '%b') AS month_name, quarter(d)::INT AS quarter, year(d)::INT AS year,
    (isodow(d) > 5)::INT AS is_weekend
FROM calendar

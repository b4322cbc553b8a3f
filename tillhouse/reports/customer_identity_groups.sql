WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest([
        'email ' || nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0'), '')
    ]) AS contact
    FROM retail_customers
),
reached(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM retail_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r
    JOIN contacts a ON a.customer_id = r.other_id
    JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id, min(other_id) AS master_id, count(*) AS group_size FROM reached GROUP BY customer_id

SELECT *
FROM (
    SELECT *, NULL::BIGINT AS line_id FROM products
    UNION ALL
    SELECT fields[1], fields[2], fields[3], fields[4], try_cast(fields[5] AS DECIMAL(18, 2)),
        try_cast(fields[6] AS DECIMAL(18, 2)), try_cast(fields[7] AS INT), fields[8], line_id
    FROM checked_lines
    WHERE feed = 'products' AND reason IS NULL
)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_id DESC NULLS LAST) = 1

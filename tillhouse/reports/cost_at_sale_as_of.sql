WITH costed AS (
    SELECT item_id, order_date, l.product_id, quantity, change_id, coalesce(l.cost_price, 0) AS listed,
        coalesce(if(change_id IS NULL, l.cost_price, c.cost_price), 0) AS price
    FROM sold_lines l
    LEFT JOIN (FROM product_changes WHERE op <> 'D') c ON c.product_id = l.product_id AND changed_at::DATE <= order_date
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT item_id AS order_item_id, order_date, product_id, change_id, price AS cost_price,
    (quantity * price)::DECIMAL(18, 2) AS cost_at_sale,
    (quantity * price - quantity * listed)::DECIMAL(18, 2) AS cost_shift
FROM costed

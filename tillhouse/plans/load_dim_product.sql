SELECT md5(product_id) AS product_key, product_id, name AS product_name, category, brand, cost_price, selling_price
FROM products

"""DuckDB SQL equivalents of the order store jobs."""

WRITE_COLUMNS = """
customer_id, order_id, order_date, total_amount, product_category, quantity, write_id
"""

CURRENT_ORDERS = f"""
SELECT {WRITE_COLUMNS}
FROM order_writes
WHERE customer_id <> '' AND order_id <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id, order_id ORDER BY write_id DESC) = 1
"""

REJECTED_WRITES = f"""
SELECT DISTINCT {WRITE_COLUMNS}
FROM order_writes
WHERE coalesce(customer_id, '') = '' OR coalesce(order_id, '') = ''
"""

CUSTOMER_ORDERS = f"""
SELECT * EXCLUDE (write_id), row_number() OVER (ORDER BY order_id) AS result_position
FROM ({CURRENT_ORDERS})
WHERE customer_id = 'C001'
"""

CATEGORY_ORDERS = f"""
SELECT * EXCLUDE (write_id),
       row_number() OVER (ORDER BY order_date, customer_id, order_id) AS result_position
FROM ({CURRENT_ORDERS})
WHERE product_category = 'Electronics' AND order_date BETWEEN '2024-05-27' AND '2024-06-29'
"""

CATEGORY_POSITIONS = f"""
SELECT * EXCLUDE (write_id),
       row_number() OVER (PARTITION BY product_category ORDER BY order_date, customer_id, order_id)
           AS index_position
FROM ({CURRENT_ORDERS})
WHERE product_category <> '' AND order_date IS NOT NULL
"""

"""Shared DuckDB SQL fragments for the reference queries kept beside each
operator.  They state the same results in plain SQL over the raw tables
``customers``, ``products`` and ``transactions`` and are used by the tests
to check the Spark operators."""

# Valid transaction lines with their line value.
VALID_LINES = """valid AS (
  SELECT *, quantity * price AS line_value FROM transactions
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity > 0 AND price > 0)"""

# Cleaned customers: survivor first by the other columns, nulls last.
CLEAN_CUSTOMERS = """clean_customers AS (
  SELECT customer_id, name, lower(trim(email)) AS email,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone, age, gender, city,
         registration_date, preferred_category,
         CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
              WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_group
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
          name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, age ASC NULLS LAST,
          gender ASC NULLS LAST, city ASC NULLS LAST, registration_date ASC NULLS LAST,
          preferred_category ASC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1)"""

# Cleaned products: survivor first by the other columns, nulls last.
CLEAN_PRODUCTS = """clean_products AS (
  SELECT product_id, trim(product_name) AS product_name, lower(trim(category)) AS category,
         coalesce(trim(brand), 'Unknown') AS brand, price, description, rating, stock_quantity,
         weight, dimensions,
         CASE WHEN price < 100000 THEN 'Budget' WHEN price < 500000 THEN 'Mid-range'
              WHEN price < 1000000 THEN 'Premium' ELSE 'Luxury' END AS price_range
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          product_name ASC NULLS LAST, category ASC NULLS LAST, brand ASC NULLS LAST,
          price ASC NULLS LAST, description ASC NULLS LAST, rating ASC NULLS LAST,
          stock_quantity ASC NULLS LAST, weight ASC NULLS LAST, dimensions ASC NULLS LAST) AS rn
        FROM products WHERE product_id IS NOT NULL) WHERE rn = 1)"""

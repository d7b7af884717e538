"""Product ranking and market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import baskets, browsing, products
from clickloom.plans.shared_sql import session_events
from clickloom.sources.tables import read_catalog, read_events, read_orders


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sold products with their catalog attributes, in descending order of units sold."""
    return products.top_products(
        products.filter_product_purchases(read_events(spark, data_dir)),
        read_catalog(spark, data_dir),
    )


TOP_PRODUCTS_SQL = """
SELECT product_id, brand AS product_name, category, price, sold_count
FROM (
    SELECT product_id, count(*) AS sold_count FROM shop_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY product_id
) LEFT JOIN shop_catalog USING (product_id)
"""


def top_products_constant(
    spark: SparkSession, data_dir: str, product_id: int = 1
) -> DataFrame:
    """Build the product ranking for an order feed without product IDs, assigning every order to ``product_id``."""
    sales = products.orders_as_sales(read_orders(spark, data_dir), product_id)
    return products.top_products(sales, read_catalog(spark, data_dir))


TOP_PRODUCTS_CONSTANT_SQL = """
SELECT product_id, brand AS product_name, category, price, sold_count
FROM (SELECT CAST(1 AS BIGINT) AS product_id, count(*) AS sold_count FROM shop_orders HAVING count(*) > 0)
LEFT JOIN shop_catalog USING (product_id)
"""


def top_products_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the product ranking."""
    return products.preview_ranking(top_products(spark, data_dir))


TOP_PRODUCTS_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (
           ORDER BY sold_count DESC, product_id, product_name NULLS FIRST, category NULLS FIRST, price NULLS FIRST
       ) AS INTEGER) AS row_no, *
FROM ({TOP_PRODUCTS_SQL}) QUALIFY row_no <= 20
"""


def weekly_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products per category and week, with category share and the previous week's sales."""
    return products.rank_weekly_category_leaders(
        read_events(spark, data_dir), read_catalog(spark, data_dir)
    )


WEEKLY_CATEGORY_LEADERS_SQL = """
WITH weekly AS (
    SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week_start, product_id, count(*) AS sold_count
    FROM shop_events WHERE event_type = 'purchase' AND event_ts IS NOT NULL GROUP BY ALL
)
SELECT w.week_start, category,
       CAST(row_number() OVER (category_week ORDER BY w.sold_count DESC, w.product_id) AS INTEGER) AS sales_rank,
       w.product_id, w.sold_count, w.sold_count / sum(w.sold_count) OVER category_week AS category_share,
       coalesce(p.sold_count, 0) AS previous_count
FROM weekly w JOIN (SELECT DISTINCT product_id, category FROM shop_catalog) USING (product_id)
LEFT JOIN weekly p ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
WINDOW category_week AS (PARTITION BY w.week_start, category)
QUALIFY sales_rank <= 3
"""


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product by allocating each order's amount across purchase events near the order time."""
    events = read_events(spark, data_dir)
    orders = read_orders(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    return products.product_revenue(events, orders, catalog)


PRODUCT_REVENUE_SQL = """
WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS piece, user_id, event_ts, product_id,
           coalesce((SELECT max(price) FROM shop_catalog c WHERE c.product_id = e.product_id AND price > 0), 1)
               AS weight
    FROM shop_events e WHERE event_type = 'purchase' AND product_id IS NOT NULL
),
booked AS MATERIALIZED (
    SELECT row_number() OVER () AS order_row, * FROM shop_orders
    QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY
        load_date DESC, order_ts DESC NULLS LAST, total_amount DESC NULLS LAST, user_id DESC NULLS LAST) = 1
),
shares AS (
    SELECT piece, order_row, total_amount * (weight / sum(weight) OVER (PARTITION BY order_row)) AS share
    FROM booked JOIN pieces USING (user_id)
    WHERE event_ts BETWEEN order_ts - INTERVAL 5 MINUTE AND order_ts + INTERVAL 5 MINUTE
)
SELECT product_id, count(DISTINCT p.piece) AS sold_count, count(DISTINCT s.piece) AS booked_count,
       coalesce(sum(share), 0) AS revenue
FROM pieces p LEFT JOIN shares s USING (piece) GROUP BY product_id
UNION ALL
SELECT NULL, 0, 0, coalesce(sum(total_amount), 0) FROM booked ANTI JOIN shares USING (order_row) HAVING count(*) > 0
"""

_BASKET_ITEMS_CTE = f"""{session_events()},
items AS (
    SELECT DISTINCT user_id, sid, product_id FROM session_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
),
all_baskets AS (SELECT count(DISTINCT (user_id, sid)) FROM items)"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs co-purchased in at least two sessions, with confidence and lift, for cross-selling."""
    return baskets.bought_together(baskets.basket_items(read_events(spark, data_dir)))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKET_ITEMS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM items)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets, baskets / a.holders AS confidence,
       confidence / (b.holders / (FROM all_baskets)) AS lift
FROM counted a JOIN counted b USING (user_id, sid)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders HAVING count(*) >= 2
"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets (two or more products in at least three baskets) as candidate bundles."""
    return baskets.frequent_itemsets(baskets.basket_items(read_events(spark, data_dir)))


FREQUENT_BASKETS_SQL = f"""
WITH RECURSIVE {_BASKET_ITEMS_CTE},
subsets AS (
    SELECT user_id, sid, [product_id] AS members FROM items
    UNION ALL
    SELECT user_id, sid, list_append(members, product_id) FROM subsets JOIN items USING (user_id, sid)
    WHERE product_id > members[-1]
)
SELECT array_to_string(members, ',') AS product_ids, CAST(len(members) AS INTEGER) AS set_size, count(*) AS baskets,
       count(*) / (FROM all_baskets) AS support
FROM subsets WHERE len(members) > 1 GROUP BY members HAVING count(*) >= 3
"""


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the product-to-product browsing graph."""
    return browsing.product_pagerank(read_events(spark, data_dir))

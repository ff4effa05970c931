"""What customers buy, when they come back, what it earns, and how late sales lines arrive.

Each report first reduces the sales lines to one row per group and day (or month), so that a
customer, product or order holding a large share of the lines is summed up before any shuffle
and the windows that follow only see as many rows per key as there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import parse_int_date, scrub
from stratum.operators.keys import assign_surrogate_key_counted
from stratum.plans.layers import Layers
from stratum.plans.silver import SILVER_PRODUCTS_SQL, SILVER_SALES_SQL, int_date_sql, scrub_sql

#: Scores run from 1 to this number.
SCORES = 5


def late_arrival_profile(layers: Layers) -> DataFrame:
    """Per order month: sales lines, how many came in a later extract than their order day, and how late."""
    lines = layers.silver("crm_sales_details").groupBy("sls_ord_num", "sls_order_dt").agg(F.count("*").alias("n"))
    deliveries = layers.raw("crm_sales_arrivals").select(
        scrub("arr_ord_num").alias("order_number"), parse_int_date("arr_extract_dt").alias("day")
    )
    first = deliveries.where("order_number IS NOT NULL AND day IS NOT NULL").groupBy("order_number").agg(F.min("day").alias("day"))
    known = lines.join(first, lines["sls_ord_num"] == first["order_number"], "left")
    days = known.groupBy(
        F.trunc("sls_order_dt", "month").alias("order_month"), F.date_diff("day", "sls_order_dt").alias("days")
    ).agg(F.sum("n").alias("n"))
    # One row per month and lateness is left; the percentile is read from their running sum.
    late = F.when(F.col("days") > 0, F.col("n"))
    month = Window.partitionBy("order_month")
    days = days.withColumn("upto", F.sum(late).over(month.orderBy("days"))).withColumn("late", F.sum(late).over(month))
    return days.groupBy("order_month").agg(
        F.sum("n").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n"))), F.lit(0)).alias("n_unknown"),
        F.coalesce(F.sum(late), F.lit(0)).alias("n_late"),
        F.min(F.when((F.col("days") > 0) & (100 * F.col("upto") >= 95 * F.col("late")), F.col("days"))).alias("p95_days_late"),
        F.max(F.when(F.col("days") > 0, F.col("days"))).alias("max_days_late"),
    )


def product_margin_by_year(layers: Layers) -> DataFrame:
    """Sales, cost and margin per product and order year, at the unit cost valid on the order day.

    The valid cost is that of the latest version started by then (the highest, if several
    started that day). Lines without a known cost, amount or quantity are only counted.
    """
    whole = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    lines = layers.silver("crm_sales_details").groupBy(
        F.col("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_if(whole).alias("n_whole"),
        F.sum(F.when(whole, F.col("sls_sales"))).alias("sales"),
        F.sum(F.when(whole, F.col("sls_quantity"))).alias("quantity"),
    )
    costs = layers.product_costs().where("prd_key IS NOT NULL AND prd_start_dt IS NOT NULL")
    costs = costs.groupBy(F.col("prd_key").alias("product_number"), F.col("prd_start_dt").alias("day")).agg(
        F.struct(F.max("prd_cost").alias("unit")).alias("cost")
    )
    # Versions and sales days of a product in one time line; each sales day takes the last cost before it.
    both = lines.unionByName(costs, allowMissingColumns=True)
    so_far = Window.partitionBy("product_number").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    unit = F.last("cost", ignorenulls=True).over(so_far)["unit"]
    priced = both.withColumn("unit", unit).where(F.col("n_lines").isNotNull())
    known = F.col("unit").isNotNull()
    out = priced.groupBy("product_number", F.year("day").alias("order_year")).agg(
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum(F.when(known, F.col("n_whole"))), F.lit(0)).alias("n_costed"),
        F.sum(F.when(known, F.col("sales"))).alias("sales_amount"),
        F.sum(F.col("quantity") * F.col("unit")).alias("cost_amount"),
    )
    return out.withColumn("margin", F.col("sales_amount") - F.col("cost_amount"))


def products_bought_together(layers: Layers) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    An order holds each product once, so even an order number with very many lines gives no
    more pairs than the result has; pairs are counted where they arise, before the shuffle.
    """
    lines = layers.silver("crm_sales_details").where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
    baskets = lines.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product")).distinct().checkpoint()
    n_all = baskets.select("order").distinct().count()
    one, other = (baskets.select("order", F.col("product").alias(name)) for name in ("product_a", "product_b"))
    pairs = one.join(other, "order").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count("*").alias("n_orders"))
    for side in ("a", "b"):
        orders = baskets.groupBy(F.col("product").alias(f"product_{side}")).agg(F.count("*").alias(f"n_orders_{side}"))
        pairs = pairs.join(orders, f"product_{side}")
    by_chance = F.col("n_orders_a").cast("double") * F.col("n_orders_b")
    return pairs.select(
        "product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
        (F.col("n_orders").cast("double") * F.lit(float(n_all)) / by_chance).alias("lift"),
    )


def customer_retention(layers: Layers) -> DataFrame:
    """Per month of the first order and month since: how many of those customers buy again."""
    months = (
        layers.silver("crm_sales_details")
        .where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
        .select("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("sls_cust_id"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since"))
    active = active.agg(F.count("*").alias("active_customers"))
    # Every customer is active in the first month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_since", size.alias("cohort_customers"), "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )


def customer_rfm_scores(layers: Layers) -> DataFrame:
    """Each buying customer's last order date, orders and revenue, each with a score from 1 to 5.

    The score is 1 plus the whole fifths of all customers that have a strictly smaller value;
    NULL is smaller than any value.
    """
    lines = layers.silver("crm_sales_details").where("sls_cust_id IS NOT NULL")
    customers = lines.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("n_orders"),
        F.sum("sls_sales").alias("sales_amount"),
    ).checkpoint()
    return customers.select(
        "*",
        _score(customers, "last_order_date").alias("recency_score"),
        _score(customers, "n_orders").alias("frequency_score"),
        _score(customers, "sales_amount").alias("monetary_score"),
    )


def _score(rows: DataFrame, column: str) -> Column:
    """1 plus the number of bounds below the value, the bounds being the values at each fifth of the order.

    At least k fifths of all rows have smaller values just if the row that completes the
    k-th fifth has one. Only those four values come back from the distributed sort.
    """
    ordered, n = assign_surrogate_key_counted(rows.select(column), "place", [F.col(column).asc_nulls_first()])
    places = [-(-k * n // SCORES) for k in range(1, SCORES)]
    found = {r["place"]: r[column] for r in ordered.where(F.col("place").isin(places)).collect()}
    score = F.lit(1)
    for place in places if n else []:
        bound = F.lit(found[place]).cast(rows.schema[column].dataType)
        above = F.col(column).isNotNull() if found[place] is None else F.coalesce(F.col(column) > bound, F.lit(False))
        score = score + above.cast("int")
    return score


# ---------------------------------------------------------------------------
# DuckDB statements.
LATE_ARRIVAL_PROFILE_SQL = f"""
WITH a AS (SELECT {scrub_sql('arr_ord_num')} AS o, min({int_date_sql('arr_extract_dt')}) AS d
           FROM crm_sales_arrivals GROUP BY 1),
l AS (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, d - sls_order_dt AS late
      FROM ({SILVER_SALES_SQL}) s LEFT JOIN a ON a.o = s.sls_ord_num)
SELECT order_month, count(*) AS n_lines, count(*) FILTER (WHERE late IS NULL) AS n_unknown,
       count(*) FILTER (WHERE late > 0) AS n_late,
       CAST(quantile_disc(late, 0.95) FILTER (WHERE late > 0) AS INTEGER) AS p95_days_late,
       CAST(max(late) FILTER (WHERE late > 0) AS INTEGER) AS max_days_late
FROM l GROUP BY 1
"""

PRODUCT_MARGIN_BY_YEAR_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS i, * FROM ({SILVER_SALES_SQL})),
c AS (SELECT s.i, arg_max(p.prd_cost, (p.prd_start_dt, p.prd_cost)) AS unit
      FROM s JOIN ({SILVER_PRODUCTS_SQL}) p ON p.prd_key = s.sls_prd_key AND p.prd_start_dt <= s.sls_order_dt
      GROUP BY s.i),
l AS (SELECT s.*, unit, unit IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed
      FROM s LEFT JOIN c ON c.i = s.i)
SELECT sls_prd_key AS product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS n_lines,
       count(*) FILTER (WHERE costed) AS n_costed,
       CAST(sum(sls_sales) FILTER (WHERE costed) AS BIGINT) AS sales_amount,
       CAST(sum(CAST(sls_quantity AS BIGINT) * unit) FILTER (WHERE costed) AS BIGINT) AS cost_amount,
       CAST(sum(sls_sales - CAST(sls_quantity AS BIGINT) * unit) FILTER (WHERE costed) AS BIGINT) AS margin
FROM l GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM ({SILVER_SALES_SQL})
           WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p),
pairs AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS n_orders
          FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, n_orders, na.n AS n_orders_a, nb.n AS n_orders_b,
       n_orders * (SELECT count(DISTINCT o) FROM b)::DOUBLE / (na.n * nb.n) AS lift
FROM pairs JOIN n na ON na.p = product_a JOIN n nb ON nb.p = product_b
"""

CUSTOMER_RETENTION_SQL = f"""
WITH l AS (SELECT sls_cust_id AS c, date_trunc('month', sls_order_dt) AS m,
                  min(date_trunc('month', sls_order_dt)) OVER (PARTITION BY sls_cust_id) AS f
           FROM ({SILVER_SALES_SQL}) WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
n AS (SELECT f, count(DISTINCT c) AS cohort_customers FROM l GROUP BY f)
SELECT CAST(l.f AS DATE) AS cohort_month, CAST(date_diff('month', l.f, l.m) AS INTEGER) AS months_since,
       cohort_customers, count(DISTINCT c) AS active_customers, count(DISTINCT c) / cohort_customers AS retention
FROM l JOIN n ON n.f = l.f GROUP BY 1, 2, 3
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_order_date,
                  count(DISTINCT sls_ord_num) AS n_orders, CAST(sum(sls_sales) AS BIGINT) AS sales_amount
           FROM ({SILVER_SALES_SQL}) WHERE sls_cust_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_orders NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales_amount NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

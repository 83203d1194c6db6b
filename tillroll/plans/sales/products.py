"""Product reports: best sellers, ABC classes, market basket analysis and entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    try_divide,
    when,
    year,
)

from tillroll.functions.amounts import cents, share, total
from tillroll.operators.baskets import find_frequent_pairs
from tillroll.operators.components import connected_components
from tillroll.operators.joins import Lookup, null_safe_join
from tillroll.operators.ranking import add_running_totals, top_n_per_group
from tillroll.plans.star.versions import get_current_products
from tillroll.scratch import materialize
from tillroll.sources.tables import read_table

# A product gets the first class whose threshold exceeds the cumulative revenue share of all
# higher-ranked products.
CLASS_A_SHARE = 0.80
CLASS_B_SHARE = 0.95


def rank_best_sellers(lines: DataFrame, group_col: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by sales per year and ``group_col``, with their sales share."""
    group_cols = ["year", group_col]
    valid_lines = lines.filter("order_date IS NOT NULL AND product_id IS NOT NULL")
    valid_lines = valid_lines.withColumn("year", year("order_date"))
    products = valid_lines.groupBy(*group_cols, "product_id").agg(
        count("*").alias("lines"), total("sales").alias("total_sales")
    )
    products = materialize(products)
    order_by = [cents("total_sales").desc(), "product_id"]
    top_products = top_n_per_group(products, group_cols, order_by, n, "position")
    group_sales = products.groupBy(group_cols).agg(
        total("total_sales").alias("group_sales")
    )
    return null_safe_join(top_products, group_sales, group_cols).select(
        *group_cols,
        "position",
        "product_id",
        "lines",
        "total_sales",
        share("total_sales", "group_sales").alias("share"),
    )


def current_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate lines and sales by current category and name, top sellers first in each category.

    Unlike the standard category report, this reconciles with the fact table: a renamed product is
    counted once, and lines without a product id are reported under a null category and name.
    """
    product_sales = lines.groupBy("product_id").agg(
        count("*").alias("lines"), total("sales").alias("sales")
    )
    report = (
        product_sales.join(get_current_products(lines), "product_id", "left")
        .groupBy("category", "product_name")
        .agg(F.sum("lines").alias("lines"), total("sales").alias("total_sales"))
    )
    return report.orderBy("category", cents("total_sales").desc(), "product_name")


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank all products by revenue and add their cumulative share and ABC class.

    Shares are computed from whole cents, so a product exactly on a threshold is classified
    correctly. Products with zero or negative net sales contribute nothing and are always class C.
    """
    valid_lines = lines.filter("product_id IS NOT NULL")
    products = valid_lines.groupBy("product_id").agg(
        cents(total("sales")).alias("cents")
    )
    revenue = greatest("cents", lit(0))
    weights = {"products": lit(1), "revenue": revenue}
    ranked = add_running_totals(products, [desc("cents"), "product_id"], weights)
    running_revenue = col("revenue_so_far")
    total_revenue = col("revenue_in_all")
    prev_share = when(revenue > 0, try_divide(running_revenue - revenue, total_revenue))
    abc_class = (
        when(prev_share < CLASS_A_SHARE, "A")
        .when(prev_share < CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        (col("cents") / 100).alias("total_sales"),
        col("products_so_far").alias("position"),
        try_divide(running_revenue, total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_copurchased_pairs(lines: DataFrame) -> DataFrame:
    """Return product pairs that appear together in at least two orders, with their lift.

    A lift above 1 means the products co-occur more often than expected if they were independent.
    """
    basket_items = (
        lines.selectExpr("order_id AS basket", "product_id AS item").dropna().distinct()
    )
    pairs = find_frequent_pairs(materialize(basket_items))
    lift = expr("double(baskets) * all_baskets / (double(baskets_a) * baskets_b)")
    output_cols = (
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        "lift",
    )
    return pairs.withColumn("lift", lift).drop("all_baskets").toDF(*output_cols)


def resolve_product_identities(lines: DataFrame) -> DataFrame:
    """Assign each product id to a connected component of ids linked by shared names.

    Ids that share a name are linked to the smallest of them rather than pairwise, so even a very
    common name produces only one edge per id.
    """
    by_id_and_name = lines.filter("product_id IS NOT NULL").groupBy(
        "product_id", "product_name"
    )
    id_name_sales = materialize(by_id_and_name.agg(total("sales").alias("sales")))
    named = id_name_sales.filter("product_name IS NOT NULL")
    name_stats = named.groupBy("product_name").agg(
        F.min("product_id").alias("first_id"), count("*").alias("ids")
    )
    shared_names = Lookup(name_stats.filter("ids > 1"), ["product_name"])
    components = connected_components(
        shared_names.join(named).select("product_id", "first_id")
    )

    products = id_name_sales.groupBy("product_id").agg(total("sales").alias("sales"))
    products = products.join(
        components.toDF("product_id", "component"), "product_id", "left"
    )
    products = materialize(
        products.withColumn("group_id", coalesce("component", "product_id"))
    )
    group_stats = products.groupBy("group_id").agg(
        count("*").alias("ids"), total("sales").alias("shared_sales")
    )
    joined = Lookup(group_stats.filter("ids > 1"), ["group_id"]).join(products, "left")
    return joined.select(
        "product_id",
        "group_id",
        coalesce("ids", lit(1)).alias("group_size"),
        coalesce("shared_sales", "sales").alias("group_sales"),
    )


def best_sellers_per_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 best-selling products per sub-category and year."""
    return rank_best_sellers(
        read_table(spark, data_dir, "order_history"), "sub_category"
    )


def sales_by_current_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by current category and product name, counting each line once."""
    return current_product_sales(read_table(spark, data_dir, "order_history"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products as A, B or C by cumulative revenue share."""
    return assign_abc_classes(read_table(spark, data_dir, "order_history"))


def products_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are repeatedly ordered together, as candidates for promotions."""
    return find_copurchased_pairs(read_table(spark, data_dir, "order_history"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of product ids whose sales are conflated in reports by product name."""
    return resolve_product_identities(read_table(spark, data_dir, "order_history"))

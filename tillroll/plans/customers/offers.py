"""Product recommendations for customers targeted by a campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit

from tillroll.functions.amounts import cents, total
from tillroll.functions.strategy import marketing_strategy
from tillroll.operators.joins import Lookup
from tillroll.operators.ranking import first_per_group, add_running_totals
from tillroll.plans.customers.rfm import customer_measures
from tillroll.scratch import materialize
from tillroll.sources.tables import read_table

FAVOURITE_KEY = ["customer_id", "sub_category"]
PRODUCT_KEY = ["sub_category", "product_id"]


def recommend_products(lines: DataFrame) -> DataFrame:
    """Recommend the best-selling unpurchased product in each customer's top sub-category by spend.

    ``position`` is the product's rank in the sub-category. Both ``product_id`` and ``position`` are
    null if the customer has already bought every product in it.

    To avoid joining customers to all candidate products, purchases are mapped to ranks and the
    first missing rank is recommended, so the cost scales only with the number of purchases.
    """
    valid_lines = lines.dropna(subset=PRODUCT_KEY)
    ranked = materialize(_rank_products(valid_lines))
    purchases = valid_lines.filter("customer_id IS NOT NULL").groupBy(
        "customer_id", *PRODUCT_KEY
    )
    purchases = materialize(purchases.agg(total("sales").alias("sales")))
    spending = purchases.groupBy(FAVOURITE_KEY).agg(
        cents(total("sales")).alias("cents")
    )
    favourites = first_per_group(
        spending, ["customer_id"], [desc("cents"), "sub_category"]
    )

    favourite_purchases = Lookup(favourites.select(FAVOURITE_KEY), FAVOURITE_KEY).join(
        purchases, "left_semi"
    )
    purchased_ranks = Lookup(ranked, PRODUCT_KEY).join(materialize(favourite_purchases))
    recommended_ranks = materialize(_first_unpurchased_rank(purchased_ranks))
    product_lookup = Lookup(
        ranked.withColumn("wanted", col("position")), ["sub_category", "wanted"]
    )
    return product_lookup.join(recommended_ranks, "left").select(
        *FAVOURITE_KEY, "product_id", "position"
    )


def _rank_products(lines: DataFrame) -> DataFrame:
    """Rank products by sales within each sub-category as ``position``; break ties by lowest id."""
    products = lines.groupBy(PRODUCT_KEY).agg(cents(total("sales")).alias("cents"))
    sort_order = [desc("cents"), "product_id"]
    ranked = add_running_totals(
        products, sort_order, {"products": lit(1)}, ["sub_category"]
    )
    return ranked.select(*PRODUCT_KEY, col("products_so_far").alias("position"))


def _first_unpurchased_rank(purchased_ranks: DataFrame) -> DataFrame:
    """Return the first unpurchased rank as ``wanted``: either 1 or a purchased rank plus one."""
    candidates = purchased_ranks.selectExpr(
        *FAVOURITE_KEY,
        "stack(3, position, true, position + 1, false, 1L, false) AS (wanted, owned)"
    )
    ranks = candidates.groupBy(*FAVOURITE_KEY, "wanted").agg(
        bool_or("owned").alias("owned")
    )
    return (
        ranks.filter("NOT owned")
        .groupBy(FAVOURITE_KEY)
        .agg(F.min("wanted").alias("wanted"))
    )


def campaign_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a relevant, unpurchased best seller to each customer with a marketing strategy."""
    lines = read_table(spark, data_dir, "order_history")
    strategy = marketing_strategy("recency", "frequency").alias("strategy")
    targeted_customers = (
        customer_measures(lines).select("customer_id", strategy).dropna()
    )
    return targeted_customers.join(recommend_products(lines), "customer_id", "left")

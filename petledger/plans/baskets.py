"""Products that are bought together, and recommendations learned from them.

Pairs are counted within baskets, whatever a basket is: a customer's purchases
on one day, or all of them. A basket of n products has about n * n / 2 pairs, so
large baskets are cut into blocks, and each pair of blocks is a group of its
own. Pairs are summed where they arise, before they are shuffled. Recommendations
need only the most similar products of each, so they do without most pairs of the
few customers who bought a large part of all products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.operators.metrics import top_k, top_k_per_group
from petledger.session import Scratch
from petledger.sources.star import read_table

BLOCK_PRODUCTS = 256


def shared_baskets(items: DataFrame, basket: list[str], block: int = BLOCK_PRODUCTS, further: DataFrame | None = None) -> DataFrame:
    """(product_id, companion_id, shared_baskets) in both directions, from distinct (``basket``, product_id) rows.

    Pairs in ``further`` (product_id, companion_id) are returned too, with 0 if they share no basket.
    """
    sizes = items.groupBy(*basket).agg(F.count(F.lit(1)).alias("__size"))
    # Most baskets are one block; only the others are listed and joined.
    blocks = sizes.filter(F.col("__size") > block).select(*basket, F.ceil(F.col("__size") / block).cast("int").alias("__blocks"))
    placed = items.join(blocks, basket, "left").na.fill(1, ["__blocks"])
    placed = placed.withColumn("__block", F.pmod(F.xxhash64("product_id"), F.col("__blocks")).cast("int"))
    # Each block meets itself and the blocks after it once.
    left = placed.select(*basket, F.col("product_id").alias("__a"), F.col("__block").alias("__i"), F.explode(F.expr("sequence(__block, __blocks - 1)")).alias("__j"))
    right = placed.select(*basket, F.col("product_id").alias("__b"), F.explode(F.expr("sequence(0, __block)")).alias("__i"), F.col("__block").alias("__j"))
    pairs = left.join(right, [*basket, "__i", "__j"]).filter("__i < __j or __a < __b").select("__a", "__b", F.lit(1).alias("__met"))
    if further is not None:
        pairs = pairs.unionByName(further.select(F.col("product_id").alias("__a"), F.col("companion_id").alias("__b"), F.lit(None).cast("int").alias("__met")))
    counted = pairs.groupBy(F.least("__a", "__b").alias("low"), F.greatest("__a", "__b").alias("high")).agg(F.count("__met").alias("shared_baskets"))
    ends = F.array(F.struct(F.col("low").alias("product_id"), F.col("high").alias("companion_id")), F.struct(F.col("high").alias("product_id"), F.col("low").alias("companion_id")))
    return counted.select("shared_baskets", F.inline(ends)).select("product_id", "companion_id", "shared_baskets")


def companions(items: DataFrame, basket: list[str], most: int = 5) -> DataFrame:
    """For each product, the ``most`` others that share most baskets with it, of equal ones the smaller ids."""
    best = top_k_per_group(
        shared_baskets(items, basket), ["product_id"], most, [F.col("shared_baskets").desc(), F.col("companion_id").asc()]
    )
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_baskets"))
    return best.join(held, "product_id").select(
        "product_id", "rank", "companion_id", "shared_baskets", "product_baskets", (F.col("shared_baskets") / F.col("product_baskets")).alias("share")
    )


def often_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five products most often bought by the same customer on the same day."""
    basket = ["customer_id", "date_id"]
    items = read_table(spark, folder, "fact_sales").select(*basket, "product_id").dropna().distinct()
    return companions(Scratch(spark).write(items, "basket-items"), basket)


#: Companions of a product that speak for each other, and popular products offered where they leave room.
SIMILAR, POPULAR = 50, 100
#: Customers with more products than this are large; of so many of the largest, pairs aren't listed one by one.
LARGE_PRODUCTS, LARGE_CUSTOMERS = 1000, 8


def large_customers(bought: DataFrame, more_than: int = LARGE_PRODUCTS) -> DataFrame:
    """(customer_id, bit): the few customers with most products, each with a bit of its own."""
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > more_than)
    ranked = top_k(sizes, LARGE_CUSTOMERS, [F.desc("size"), F.asc("customer_id")])
    return ranked.select("customer_id", F.expr("shiftleft(1, rank - 1)").alias("bit"))


def _likely_pairs(products: DataFrame) -> DataFrame:
    """(product_id, companion_id): whatever can be among the most similar products through large customers alone.

    ``products`` has (product_id, buyers, large), the last with the bits of the
    large customers that bought it. Of the products that share equally many of
    these customers with a given one, those with the fewest buyers are the most
    alike. So the first few are enough, and they are the same for all products
    with the same bits.
    """
    held = products.filter("large <> 0")
    few = [F.asc("buyers"), F.asc("product_id")]
    firsts = top_k_per_group(held, ["large"], SIMILAR + 1, few).select("product_id", "buyers", F.col("large").alias("theirs"))
    met = held.select("large").distinct().crossJoin(F.broadcast(firsts)).withColumn("shared", F.bit_count(F.col("large").bitwiseAND(F.col("theirs"))))
    met = top_k_per_group(met.filter("shared > 0"), ["large", "shared"], SIMILAR + 1, few).select("large", F.col("product_id").alias("companion_id"))
    return held.select("product_id", "large").join(F.broadcast(met), "large").filter("product_id <> companion_id").select("product_id", "companion_id")


def similar_products(bought: DataFrame, large: DataFrame, scratch: Scratch) -> DataFrame:
    """(product_id, companions): the most similar products of each with their likeness, as an array.

    Customers in ``large`` count as all others do, but a pair that only they
    share is listed only where it can be among the most similar.
    """
    bits = bought.join(F.broadcast(large), "customer_id", "left")
    products = scratch.write(bits.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), F.coalesce(F.bit_or("bit"), F.lit(0)).alias("large")), "product-buyers")
    others = products.select(F.col("product_id").alias("companion_id"), F.col("buyers").alias("others"), F.col("large").alias("theirs"))
    pairs = shared_baskets(bought.join(F.broadcast(large), "customer_id", "left_anti"), ["customer_id"], further=_likely_pairs(products))
    pairs = pairs.join(products, "product_id").join(others, "companion_id")
    shared = F.col("shared_baskets") + F.bit_count(F.col("large").bitwiseAND(F.col("theirs")))
    alike = pairs.withColumn("likeness", shared / F.sqrt(F.col("buyers").cast("double") * F.col("others")))
    alike = top_k_per_group(alike, ["product_id"], SIMILAR, [F.col("likeness").desc(), F.col("companion_id").asc()])
    listed = F.collect_list(F.struct(F.col("companion_id").alias("product_id"), "likeness"))
    return products.select("product_id", "buyers").join(alike.groupBy("product_id").agg(listed.alias("companions")), "product_id", "left")


def _scores(purchases: DataFrame) -> DataFrame:
    """(customer_id, product_id, score) of all companions of what customers bought, but for what they have."""
    # What a customer has counts as not a number, and so does every sum with it.
    own = F.array(F.struct("product_id", F.lit(float("nan")).alias("likeness")))
    every = purchases.select("customer_id", F.inline(F.concat(own, F.coalesce("companions", F.slice(own, 1, 0)))))
    return every.groupBy("customer_id", "product_id").agg(F.sum("likeness").alias("score")).filter(~F.isnan("score"))


def recommendations(bought: DataFrame, most: int = 10, large_products: int = LARGE_PRODUCTS) -> DataFrame:
    """(customer_id, rank, product_id, score): products that buyers of the same things bought, and this customer didn't.

    ``bought`` has distinct (customer_id, product_id) rows. Two products are the
    more alike, the more customers they share, measured against how many each
    has; a product's score is the sum of its likeness to all that the customer
    bought. Customers with too few such products are offered popular ones, which
    score below any similar product.

    The few largest customers with more than ``large_products`` products are worked
    on by many tasks each; this changes no result.
    """
    scratch = Scratch(bought.sparkSession)
    large = scratch.write(large_customers(bought, large_products), "large-customers")
    similar = scratch.write(similar_products(bought, large, scratch), "similar-products")
    order = [F.col("score").desc(), F.col("product_id").asc()]
    companions_of = lambda how: bought.join(F.broadcast(large), "customer_id", how).join(similar.select("product_id", "companions"), "product_id")
    # Lists of companions are sent to the customer's task, and only opened there.
    scored = _scores(companions_of("left_anti").repartition("customer_id")).unionByName(_scores(companions_of("left_semi")))
    best = scratch.write(top_k_per_group(scored, ["customer_id"], most, order).drop("rank"), "scored-products")
    # A fixed number of popular products, offered to those with room for them.
    popular = similar.orderBy(F.desc("buyers"), "product_id").limit(POPULAR).agg(F.max("buyers").alias("top"), F.collect_list(F.struct("product_id", "buyers")).alias("all"))
    full = best.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= most)
    offered = bought.select("customer_id").distinct().join(full, "customer_id", "left_anti").crossJoin(F.broadcast(popular))
    offered = offered.select("customer_id", "top", F.inline("all")).select("customer_id", "product_id", (F.col("buyers") / F.col("top") * 1e-9).alias("score"))
    pair = ["customer_id", "product_id"]
    fresh = offered.join(bought, pair, "left_anti").join(best, pair, "left_anti")
    return top_k_per_group(best.unionByName(fresh), ["customer_id"], most, order).select("customer_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each known customer with purchases, learned from what similar customers buy."""
    customers, products = (read_table(spark, folder, n) for n in ("dim_customer", "dim_product"))
    sold = read_table(spark, folder, "fact_sales").select("customer_id", "product_id").dropna().distinct()
    known = sold.join(customers.select("customer_id"), "customer_id", "left_semi").join(products.select("product_id"), "product_id", "left_semi")
    found = recommendations(Scratch(spark).write(known, "purchases"))
    return found.join(products.select("product_id", "product_name"), "product_id").select("customer_id", "rank", "product_id", "product_name", "score")

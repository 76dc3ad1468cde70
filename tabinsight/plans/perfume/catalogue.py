"""A merged catalogue of both retailers' perfumes, with normalised ingredient lists and their allergens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import percent
from tabinsight.functions.text import (
    clean_item,
    parse_list_items,
    extract_pound_amounts,
)
from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.quantiles import exact_quantiles
from tabinsight.plans.perfume.extraction import LAYOUTS, NOT_FOUND, extract_all
from tabinsight.plans.perfume.fetches import recency_key, is_successful
from tabinsight.runtime import checkpoint


def get_latest_products(pages_df: DataFrame) -> DataFrame:
    """Return the product from each URL's latest successful fetch, counting successful fetches in ``good_fetches``.

    Partial aggregation keeps only each task's latest fetch per URL before the shuffle. In a streaming
    query, the state holds only that one fetch per URL.
    """
    product = F.struct("fetch_id", "layout", *NOT_FOUND)
    latest_df = (
        extract_all(pages_df)
        .groupBy("url")
        .agg(F.max_by(product, recency_key()).alias("shown"), F.count("*").alias("n"))
    )
    return _normalise_products(
        latest_df.select("url", "shown.*", F.col("n").alias("good_fetches")),
        "good_fetches",
    )


def extract_latest_pages(pages_df: DataFrame) -> DataFrame:
    """Extract product fields from each URL's latest successful fetch, with placeholders for missing elements.

    The latest fetch is selected without reading any HTML, and only that fetch is parsed.
    """
    valid_df = pages_df.filter(is_successful() & F.col("layout").isin(*LAYOUTS))
    latest_fetches = LookupTable(
        valid_df.groupBy("url").agg(F.max(recency_key()).fetch_id.alias("fetch_id")),
        ["url", "fetch_id"],
    )
    return extract_all(latest_fetches.attach(valid_df, "semi", hot_keys=False))


def merge_catalogue(pages_df: DataFrame) -> DataFrame:
    """Return the latest record for each product page, with numeric prices and nulls for missing text."""
    return _normalise_products(extract_latest_pages(pages_df))


def _normalise_products(extracted_df: DataFrame, *extra_cols: str) -> DataFrame:
    text_cols = [
        F.when(~F.col(name).isin("", *NOT_FOUND[name]), F.col(name)).alias(name)
        for name in ("product_name", "product_description", "ingredients")
    ]
    price_cols = [
        F.array_min("amounts").alias("price_min"),
        F.array_max("amounts").alias("price_max"),
    ]
    priced_df = extracted_df.withColumn("amounts", extract_pound_amounts("price"))
    return priced_df.select(
        "url", "fetch_id", "layout", *text_cols, *price_cols, *extra_cols
    )


def explode_ingredients(catalogue_df: DataFrame) -> DataFrame:
    """Return one row per product and distinct normalised ingredient, with its 1-based list position."""
    exploded_df = catalogue_df.select(
        "url", F.posexplode(parse_list_items("ingredients")).alias("at", "ingredient")
    )
    return exploded_df.select(
        "url", "ingredient", (F.col("at") + 1).alias("list_position")
    )


def annotate_allergens(catalogue_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Add ``ingredient_count``, ``allergen_count`` and the sorted ``allergens`` to a materialised catalogue.

    An ingredient must match a term exactly, since a harmless substance's name can contain an allergen's
    name. Without an ingredient list the allergens are unknown, so they are null rather than empty.
    """
    grouped_terms = terms_df.dropna().groupBy(clean_item("term").alias("ingredient"))
    allergen_lookup = LookupTable(
        grouped_terms.agg(F.collect_set("allergen").alias("allergens")), ["ingredient"]
    )
    allergens = F.array_sort(F.array_distinct(F.flatten(F.collect_list("allergens"))))
    allergens_df = (
        allergen_lookup.attach(explode_ingredients(catalogue_df), "left")
        .groupBy("url")
        .agg(
            F.count("*").cast("int").alias("ingredient_count"),
            F.size(allergens).alias("allergen_count"),
            allergens.alias("allergens"),
        )
    )
    return catalogue_df.join(allergens_df, "url", "left").fillna(
        0, ["ingredient_count"]
    )


def prices_by_allergen(annotated_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Count the priced products containing each listed allergen and compare prices with and without it."""
    valid_df = annotated_df.filter(F.isnotnull("allergens") & F.isnotnull("price_min"))
    priced_df = checkpoint(
        valid_df.select("allergens", F.col("price_min").alias("price"))
    )
    total_products, total_price = priced_df.agg(F.count("*"), F.sum("price")).first()

    exploded_df = priced_df.select(F.explode("allergens").alias("allergen"), "price")
    price_sum = F.sum("price").alias("pounds")
    stats_df = exact_quantiles(
        exploded_df, "price", {"median_price_with": 0.5}, ["allergen"], [price_sum]
    )
    allergens_df = terms_df.select("allergen").dropna().distinct()
    summary_df = (
        allergens_df.join(stats_df, "allergen", "left")
        .fillna(0, ["n", "pounds"])
        .withColumnRenamed("n", "products")
    )
    mean_price_without = F.try_divide(
        F.lit(total_price) - F.col("pounds"), total_products - F.col("products")
    )
    return summary_df.select(
        "allergen",
        "products",
        percent("products", F.lit(total_products)).alias("share_pct"),
        F.try_divide("pounds", "products").alias("mean_price_with"),
        "median_price_with",
        mean_price_without.alias("mean_price_without"),
    )

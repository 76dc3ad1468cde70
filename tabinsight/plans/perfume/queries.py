"""Queries over the crawled pages and the perfume data extracted from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabinsight.functions.text import strip
from tabinsight.operators.html_fields import ElementSelector, extract_fields
from tabinsight.plans.perfume import (
    catalogue,
    extraction,
    fetches,
    jobs,
    matching,
    pricing,
)
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import read_table

_ADVERT = ElementSelector("div", has_class="ad")
ARTICLE_RULES = {
    "title": ElementSelector("title"),
    "first_link": ElementSelector("a", inside=ElementSelector("nav")),
    "ad_text": _ADVERT,
    "heading": ElementSelector("h1", after=_ADVERT),
}


def extract_products_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export name, ingredients and price from every successful fetch of the first retailer."""
    return jobs.export_products(
        _read_product_pages(spark, data_dir),
        OutputFolder.fresh(spark, "products-a"),
        "a",
    )


def extract_products_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export name, description, price range and ingredients from every successful fetch of the second retailer."""
    return jobs.export_products(
        _read_product_pages(spark, data_dir),
        OutputFolder.fresh(spark, "products-b"),
        "b",
    )


def crawl_list_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawl list's products to one CSV file per retailer, and return the records read back from the files."""
    tables = read_table(spark, data_dir, "crawl_list"), _read_product_pages(
        spark, data_dir
    )
    return jobs.export_crawl_list(*tables, OutputFolder.fresh(spark, "crawl-export"))


def perfume_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pricing job end to end and return each product's actual and predicted price."""
    output = OutputFolder.fresh(spark, "perfume-prices")
    return jobs.predict_prices(
        _read_product_pages(spark, data_dir),
        _read_allergen_terms(spark, data_dir),
        output,
    )


def page_field_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, first navigation link, advert and heading from arbitrary pages using element selectors."""
    fields = extract_fields(
        read_table(spark, data_dir, "pages").select("page_id", "html"), ARTICLE_RULES
    )
    return fields.withColumns({name: strip(name) for name in ARTICLE_RULES})


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that did not return HTTP 200 and therefore produced no product."""
    return fetches.get_failed_fetches(_read_product_pages(spark, data_dir))


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl list URLs with no successful fetch, so that an interrupted crawl can resume."""
    return fetches.get_backlog(
        read_table(spark, data_dir, "crawl_list"), _read_product_pages(spark, data_dir)
    )


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all fetches with the crawl list, flagging unlisted fetches and entries that were never attempted."""
    return fetches.audit_fetches(
        read_table(spark, data_dir, "crawl_list"), _read_product_pages(spark, data_dir)
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extraction coverage per field and retailer. A sudden drop indicates that the markup has changed."""
    return extraction.compute_field_coverage(
        extraction.extract_all(_read_product_pages(spark, data_dir))
    )


def product_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a merged catalogue with the latest state and numeric prices of every product page."""
    return jobs.write_catalogue(
        _read_product_pages(spark, data_dir), OutputFolder.fresh(spark, "catalogue")
    )


def product_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the free-text ingredient lists into one normalised row per product and ingredient."""
    return catalogue.explode_ingredients(
        catalogue.merge_catalogue(_read_product_pages(spark, data_dir))
    )


def allergen_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the annotated catalogue and return the allergens found in each product's ingredient list."""
    return _build_annotated_catalogue(spark, data_dir).select(
        "url", "ingredient_count", "allergen_count", "allergens"
    )


def allergen_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each allergen's frequency and the prices of perfumes with and without it."""
    return catalogue.prices_by_allergen(
        _build_annotated_catalogue(spark, data_dir),
        _read_allergen_terms(spark, data_dir),
    )


def ingredient_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each common ingredient, so that co-occurring ingredients have similar vectors."""
    return pricing.embed_ingredients(
        catalogue.merge_catalogue(_read_product_pages(spark, data_dir))
    )


def cross_retailer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all retailer and third-party seller listings with their resolved ``perfume_id``."""
    pages = _read_product_pages(spark, data_dir).unionByName(
        _read_seller_pages(spark, data_dir)
    )
    listings = matching.group_listings(
        jobs.write_catalogue(pages, OutputFolder.fresh(spark, "listings"))
    )
    return listings.select(
        "url",
        "layout",
        "perfume_id",
        "product_name",
        "product_description",
        "price_min",
    )


def perfume_integration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the integration job and return one record per perfume, with both retailers' prices and disputed allergens."""
    tables = (
        _read_product_pages(spark, data_dir),
        _read_seller_pages(spark, data_dir),
        _read_allergen_terms(spark, data_dir),
    )
    return jobs.integrate_perfumes(
        *tables, OutputFolder.fresh(spark, "perfume-integration")
    )


def perfume_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the price model, then reload it to predict the price of every seller listing."""
    training_output = OutputFolder.fresh(spark, "perfume-prices")
    jobs.predict_prices(
        _read_product_pages(spark, data_dir),
        _read_allergen_terms(spark, data_dir),
        training_output,
    )
    return jobs.score_prices(
        _read_seller_pages(spark, data_dir),
        OutputFolder.fresh(spark, "price-scoring"),
        training_output.root,
    )


def _read_seller_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seller_pages")


def _read_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_pages")


def _read_allergen_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "allergen_terms")


def _build_annotated_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    output = OutputFolder.fresh(spark, "allergens")
    return jobs.write_annotated_catalogue(
        _read_product_pages(spark, data_dir),
        _read_allergen_terms(spark, data_dir),
        output,
    )

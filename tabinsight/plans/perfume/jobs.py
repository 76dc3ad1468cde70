"""Jobs that build product exports, an annotated catalogue, deduplicated perfumes and a price model from stored pages."""

from __future__ import annotations

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.metrics import regression_metrics
from tabinsight.operators.sampling import filter_split, train_test_split
from tabinsight.plans.perfume import matching, pricing
from tabinsight.plans.perfume.catalogue import (
    annotate_allergens,
    extract_latest_pages,
    merge_catalogue,
)
from tabinsight.plans.perfume.extraction import LAYOUTS, NOT_FOUND, extract_layout
from tabinsight.plans.perfume.fetches import get_failed_fetches, is_successful
from tabinsight.runtime import checkpoint, run_concurrently
from tabinsight.sources.large_csv import open_csv
from tabinsight.sources.single_file import write_csv_file
from tabinsight.sources.sinks import OutputFolder

TEST_SHARE = Fraction(3, 10)


def export_products(pages: DataFrame, output: OutputFolder, layout: str) -> DataFrame:
    """Write one retailer's ``products`` CSV and ``failed_fetches`` table, and return the products."""
    products = checkpoint(extract_layout(pages, layout))
    failed_fetches = get_failed_fetches(pages.filter(F.col("layout") == layout))
    write_tasks = [
        partial(output.write_csv, "products", products.drop("fetch_id")),
        partial(output.write_table, "failed_fetches", failed_fetches),
    ]
    run_concurrently(output.spark, write_tasks)
    return products


def export_crawl_list(
    crawl_list: DataFrame, pages: DataFrame, output: OutputFolder
) -> DataFrame:
    """Export one product CSV file per retailer in crawl list order, and return the records read back from the files.

    Each entry, including duplicates, produces a record from the latest successful fetch of its URL. Entries without
    one are written to ``unanswered_entries``. Returned records include file name, 1-based record number and byte offset.
    """
    product_lookup = LookupTable(extract_latest_pages(pages), ["url"])
    listed_products = checkpoint(
        product_lookup.attach(crawl_list.select("entry_id", "url"))
    )
    fetched_url_lookup = LookupTable(
        pages.filter(is_successful()).select("url").distinct(), ["url"]
    )

    def export_layout(layout: str) -> DataFrame:
        file_name = LAYOUTS[layout].file_name
        columns = {field: field for field in LAYOUTS[layout].fields()}
        write_csv_file(
            listed_products.filter(F.col("layout") == layout),
            output.path(file_name),
            columns,
            ["entry_id"],
        )
        headers, records = open_csv(output.spark, output.path(file_name))
        cols_by_header = {
            header: F.get("texts", index) for index, header in enumerate(headers)
        }
        field_cols = [
            cols_by_header.get(field, F.lit(None)).cast("string").alias(field)
            for field in NOT_FOUND
        ]
        metadata_cols = F.lit(file_name).alias("file_name"), "record_no", "byte_offset"
        return records.filter("record_no > 0").select(*metadata_cols, *field_cols)

    write_unmatched = partial(
        output.write_table,
        "unanswered_entries",
        fetched_url_lookup.attach(crawl_list, "anti"),
    )
    _, *exported_dfs = run_concurrently(
        output.spark,
        [write_unmatched, *[partial(export_layout, layout) for layout in LAYOUTS]],
    )
    return reduce(DataFrame.union, exported_dfs)


def write_catalogue(pages: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return the merged ``catalogue`` of both retailers."""
    return output.write_table("catalogue", merge_catalogue(pages))


def write_annotated_catalogue(
    pages: DataFrame, terms: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write the catalogue, then annotate it with allergens and write and return it as ``annotated_products``."""
    return output.write_table(
        "annotated_products", annotate_allergens(write_catalogue(pages, output), terms)
    )


def predict_prices(
    pages: DataFrame, terms: DataFrame, output: OutputFolder
) -> DataFrame:
    """Fit embeddings and a price model on the training split, and return predictions for both splits.

    Writes the catalogue, ``embeddings``, ``predictions`` and ``test_scores``. The model, embeddings and allergen list
    are saved as one bundle in the ``price_model`` folder, atomically replacing the previous version.
    """
    annotated = write_annotated_catalogue(pages, terms, output).withColumnRenamed(
        "price_min", "price"
    )
    valid_products = annotated.filter(
        (F.col("price") > 0) & (F.col("ingredient_count") > 0)
    )
    products = train_test_split(valid_products, ["url"], TEST_SHARE)
    embeddings = output.write_table(
        "embeddings", pricing.embed_ingredients(filter_split(products, "train"))
    )

    output_cols = ["url", "price", "allergen_count", "split"]
    inputs = checkpoint(
        pricing.with_composition_embedding(products, embeddings).select(
            *output_cols, "allergens", "composition"
        )
    )
    model = pricing.fit_price_model(filter_split(inputs, "train"))
    predictions = output.write_table(
        "predictions", model.transform(inputs).select(*output_cols, "predicted_price")
    )
    test_metrics = regression_metrics(
        filter_split(predictions, "test"), "price", "predicted_price"
    )
    write_tasks = [
        partial(
            pricing.PriceBundle(terms, embeddings, model).save,
            output.path("price_model"),
        ),
        partial(output.write_table, "test_scores", test_metrics),
    ]
    run_concurrently(output.spark, write_tasks)
    return predictions


def score_prices(
    pages: DataFrame, output: OutputFolder, model_folder: str
) -> DataFrame:
    """Predict prices for newly crawled products using the bundle saved by ``predict_prices``, without retraining.

    Writes their catalogue and returns ``scored_products``. Products without ingredients get a null prediction.
    """
    terms, embeddings, model = pricing.PriceBundle.load(
        output.spark, f"{model_folder}/price_model"
    )
    inputs = pricing.with_composition_embedding(
        write_annotated_catalogue(pages, terms, output), embeddings
    )
    scored = model.transform(
        inputs.withColumn("allergens", F.coalesce("allergens", F.array()))
    ).select(
        "url",
        F.col("price_min").alias("price"),
        "ingredient_count",
        "allergen_count",
        F.when(F.col("ingredient_count") > 0, F.col("predicted_price")).alias(
            "predicted_price"
        ),
    )
    return output.write_table("scored_products", scored)


def integrate_perfumes(
    pages: DataFrame, seller_pages: DataFrame, terms: DataFrame, output: OutputFolder
) -> DataFrame:
    """Merge retailer and third-party seller listings into one record per perfume, and return the ``perfumes`` table.

    Also writes ``failed_fetches``, the catalogue, and the annotated ``listings`` with their ``perfume_id``.
    """
    pages = pages.unionByName(seller_pages)
    output.write_table("failed_fetches", get_failed_fetches(pages))
    listings = output.write_table(
        "listings",
        matching.group_listings(write_annotated_catalogue(pages, terms, output)),
    )
    return output.write_table("perfumes", matching.summarise_perfumes(listings))

"""Per-retailer HTML extraction of product name, price and ingredients, with placeholders for missing fields."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.numeric import percent
from tabinsight.functions.text import format_range, strip_or_default
from tabinsight.operators.html_fields import ElementSelector, extract_fields
from tabinsight.operators.reshape import drop_missing_keys
from tabinsight.plans.perfume.fetches import is_successful

# Placeholders for elements that are missing from a page.
NO_NAME = "Product name not found"
NO_DESCRIPTION = "Product description not found"
NO_PRICE = "Price not found"
NO_PRICE_BOX = "Price div not found"
NO_INGREDIENTS = "Ingredients not found"
NO_INGREDIENT_SECTION = "Ingredients section not found."

NOT_FOUND = {
    "product_name": (NO_NAME,),
    "product_description": (NO_DESCRIPTION,),
    "price": (NO_PRICE, NO_PRICE_BOX),
    "ingredients": (NO_INGREDIENTS, NO_INGREDIENT_SECTION),
}

# HTML selectors for retailer A.
_A_HEADING = ElementSelector("h3", {"id": "product_ingredients"})
_A_RULES = {
    "a_name": ElementSelector("h1", {"itemprop": "name"}),
    "a_price": ElementSelector(
        "div", {"class": "price price_redesign", "id": "PDP_productPrice"}
    ),
    "a_section": _A_HEADING,
    "a_ingredients": ElementSelector("p", after=_A_HEADING),
}

# HTML selectors for retailer B.
_B_PRICE_BOX = ElementSelector("div", has_class="text-red-500")
_B_PANEL = ElementSelector("div", {"data-test-id": "accordion-Ingredients-content"})
_B_RULES = {
    "b_name": ElementSelector(
        "a", inside=ElementSelector("h2", has_class="font-semibold")
    ),
    "b_description": ElementSelector("h1", {"class": "text-xl font-light"}),
    "b_price_box": _B_PRICE_BOX,
    "b_price_min": ElementSelector(
        "span", {"data-test-id": "product-price-discount-min"}, inside=_B_PRICE_BOX
    ),
    "b_price_max": ElementSelector(
        "span", {"data-test-id": "product-price-discount-max"}, inside=_B_PRICE_BOX
    ),
    "b_section": _B_PANEL,
    "b_ingredients": ElementSelector("p", inside=_B_PANEL),
}


def _default_if_no_container(
    container_col: str, default: str, content: Column
) -> Column:
    return F.when(F.isnull(container_col), default).otherwise(content)


def _layout_a_fields() -> dict[str, Column]:
    return {
        "product_name": strip_or_default("a_name", NO_NAME),
        "ingredients": _default_if_no_container(
            "a_section",
            NO_INGREDIENT_SECTION,
            strip_or_default("a_ingredients", NO_INGREDIENTS),
        ),
        "price": strip_or_default("a_price", NO_PRICE),
    }


def _layout_b_fields() -> dict[str, Column]:
    return {
        "product_name": strip_or_default("b_name", NO_NAME),
        "product_description": strip_or_default("b_description", NO_DESCRIPTION),
        "price": _default_if_no_container(
            "b_price_box",
            NO_PRICE_BOX,
            format_range("b_price_min", "b_price_max", NO_PRICE),
        ),
        "ingredients": _default_if_no_container(
            "b_section",
            NO_INGREDIENT_SECTION,
            strip_or_default("b_ingredients", NO_INGREDIENTS),
        ),
    }


@dataclass(frozen=True)
class Layout:
    """A retailer's extraction config: HTML selectors, product fields in export order, and the export file name."""

    rules: Mapping[str, ElementSelector]
    fields: Callable[[], dict[str, Column]]
    file_name: str


LAYOUTS = {
    "a": Layout(_A_RULES, _layout_a_fields, "perfumes.csv"),
    "b": Layout(_B_RULES, _layout_b_fields, "perfumes_data.csv"),
}


def extract_layout(pages_df: DataFrame, layout: str) -> DataFrame:
    """Return ``fetch_id`` and the retailer's product fields for each successful fetch with the given layout."""
    valid_df = pages_df.filter(is_successful() & (F.col("layout") == layout)).select(
        "fetch_id", "html"
    )
    product_cols = [expr.alias(name) for name, expr in LAYOUTS[layout].fields().items()]
    return extract_fields(valid_df, LAYOUTS[layout].rules).select(
        "fetch_id", *product_cols
    )


def extract_all(pages_df: DataFrame) -> DataFrame:
    """Parse all retailers' successful fetches in one pass. Fields that a layout does not define are null."""
    metadata_cols = ["fetch_id", "url", "layout", "fetched_at"]
    valid_df = pages_df.filter(is_successful() & F.col("layout").isin(*LAYOUTS)).select(
        *metadata_cols, "html"
    )
    rules = {}
    exprs_by_field = {name: [] for name in NOT_FOUND}
    for layout_code, layout in LAYOUTS.items():
        rules.update(layout.rules)
        for name, expr in layout.fields().items():
            exprs_by_field[name].append(F.when(F.col("layout") == layout_code, expr))
    product_cols = [
        F.coalesce(*exprs).alias(name) for name, exprs in exprs_by_field.items()
    ]
    return extract_fields(valid_df, rules, prefix="layout").select(
        *metadata_cols, *product_cols
    )


def compute_field_coverage(extracted_df: DataFrame) -> DataFrame:
    """Count the fetches in which each field was found, blank or missing, per retailer."""
    state_cols = [
        F.when(F.col(name).isin(*placeholders), "missing")
        .when(F.col(name) == "", "blank")
        .when(F.isnotnull(name), "found")
        for name, placeholders in NOT_FOUND.items()
    ]
    wide_df = extracted_df.select("layout", *state_cols).toDF("layout", *NOT_FOUND)
    long_df = drop_missing_keys(
        wide_df.unpivot("layout", list(NOT_FOUND), "field_name", "state"), ["state"]
    )
    state_counts = [
        F.count_if(F.col("state") == state).alias(state)
        for state in ("found", "blank", "missing")
    ]
    coverage_df = long_df.groupBy("layout", "field_name").agg(
        F.count("*").alias("fetches"), *state_counts
    )
    return coverage_df.withColumn("found_pct", percent("found", "fetches"))

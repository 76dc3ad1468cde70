"""Entity resolution for perfume listings from both retailers and third-party sellers.

Listings with identical normalised attributes are deduplicated into one product. Products with a full name and an
ingredient list (``recipe``) are *anchors*. Two anchors match if form and size are equal, their names are within a small
edit distance, and their ingredients have a Jaccard similarity of at least 0.5. Every other product is assigned only to
its best match, so it can never merge two perfumes that share a name or an ingredient list:

- A product with a full name but no ingredients matches the nearest name.
- A product with ingredients but no full name needs near-identical ingredients and a compatible partial name, or the
  same scent and an ingredient similarity of at least 0.5.
- A product with only scent, form and size matches if exactly one perfume has those values.

Each rule uses blocking keys that cover all of its candidate pairs, so no match is missed. To limit comparisons, the many
spellings of a popular perfume are compared with one canonical product, and products without a full name are compared
with perfumes rather than individual listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.text import parse_list_items, normalise_text
from tabinsight.operators.components import connected_components
from tabinsight.operators.lookup import LookupTable
from tabinsight.operators.spellings import find_fuzzy_matches
from tabinsight.runtime import (
    checkpoint,
    run_concurrently,
    get_shuffle_partitions,
    repartition_small_input,
)

# The forms in which perfume is sold. Retailers may abbreviate them to their initials before the size.
FORMS = (
    "eau de parfum",
    "eau de toilette",
    "eau de cologne",
    "parfum",
    "body mist",
    "gift set",
)

MIN_OVERLAP = 0.5
# Maximum edit distance between names, allowing one typo in each of the two listings.
MAX_SLIPS = 2
# Minimum ingredient count for matching. Shorter lists (alcohol, water, fragrance) are too generic to identify a perfume.
RECIPE_INGREDIENTS = 5

# Detects the prose that gets extracted when a page has no ingredient list.
_PROSE = r"(\S+ ){8}"
_ANCHOR, _NAMED = 3, 2
_SPELLING = ["variant", "name"]


def group_listings(catalogue: DataFrame) -> DataFrame:
    """Add ``perfume_id``, the minimum URL among listings of the same perfume, to each row of a materialised catalogue."""
    listings = checkpoint(extract_match_attributes(repartition_small_input(catalogue)))
    grouped_listings = listings.groupBy(
        "identity", "name", "brand", "scent", "variant", "recipe", "tier"
    )
    products = grouped_listings.agg(
        F.min("url").alias("id"), F.count("*").alias("listings")
    )
    products = checkpoint(
        products.withColumn("standing", F.struct("tier", "listings", "id"))
    )
    named = products.filter(F.col("tier") >= _NAMED)
    unnamed = products.filter(F.col("tier") < _NAMED)

    components = connected_components(_build_match_edges(named)).toDF("id", "root")
    members = checkpoint(
        named.join(components, "id", "left").withColumn(
            "root", F.coalesce("root", "id")
        )
    )
    brands = listings.select(F.col("stated_brand").alias("brand")).dropna().distinct()
    unnamed_matches = unnamed.join(
        _assign_best_matches(unnamed, members, brands), "id", "left"
    )
    # Group unmatched listings only if they also share an ingredient list; a partial name is not enough.
    unnamed_matches = unnamed_matches.withColumn(
        "root", F.coalesce("root", F.when(F.isnotnull("recipe"), F.col("id")))
    )
    assignments = checkpoint(
        members.unionByName(unnamed_matches.dropna(subset="root")).select(
            "identity", "id", "root"
        )
    )

    root_lookup = LookupTable(
        assignments.groupBy("root").agg(F.min("id").alias("perfume_id")), ["root"]
    )
    identity_lookup = LookupTable(
        root_lookup.attach(assignments).select("identity", "perfume_id"), ["identity"]
    )
    perfume_ids = identity_lookup.attach(listings.select("url", "identity")).drop(
        "identity"
    )
    return catalogue.join(perfume_ids, "url", "left").withColumn(
        "perfume_id", F.coalesce("perfume_id", "url")
    )


def summarise_perfumes(listings: DataFrame) -> DataFrame:
    """Aggregate annotated listings by perfume into its allergens and each retailer's listing count and minimum price.

    ``disputed_allergens`` holds those listed by only one retailer, and is null unless both list ingredients.
    """

    def build_retailer_aggs(layout: str) -> list[Column]:
        is_retailer = F.col("layout") == layout
        allergen_lists = F.collect_set(F.when(is_retailer, F.col("allergens")))
        return [
            F.count_if(is_retailer).alias(f"listings_{layout}"),
            F.min(F.when(is_retailer, F.col("price_min"))).alias(f"price_{layout}"),
            F.when(
                F.size(allergen_lists) > 0, F.array_distinct(F.flatten(allergen_lists))
            ).alias(layout),
        ]

    all_allergens = F.coalesce(F.array_union("a", "b"), "a", "b")
    disputed_allergens = F.array_except(
        F.array_union("a", "b"), F.array_intersect("a", "b")
    )
    return (
        listings.groupBy("perfume_id")
        .agg(*build_retailer_aggs("a"), *build_retailer_aggs("b"))
        .select(
            "perfume_id",
            *[
                f"{metric}_{layout}"
                for metric in ("listings", "price")
                for layout in "ab"
            ],
            F.sort_array(all_allergens).alias("allergens"),
            F.sort_array(disputed_allergens).alias("disputed_allergens"),
        )
    )


def extract_match_attributes(catalogue: DataFrame) -> DataFrame:
    """Extract each listing's normalised match attributes (null if missing) and its deduplication key, ``identity``.

    ``name`` concatenates brand and scent; ``brand`` and ``scent`` are each set only when the other is missing.
    ``variant`` is form and size. ``tier`` is 2 for a full name, plus 1 for a ``recipe``. The ``recipe`` stores the
    ingredients as 64-bit hashes, because it is included in most shuffles and is only used for comparison.
    """

    def compact_name(text: Column) -> Column:
        return F.regexp_replace(text, r"\band\b| ", "")

    is_layout_a = F.col("layout") == "a"
    title = normalise_text(
        F.when(is_layout_a, F.col("product_name")).otherwise(
            F.col("product_description")
        )
    )
    abbreviations = {form: "".join(word[0] for word in form.split()) for form in FORMS}
    for form, abbreviation in abbreviations.items():
        title = F.regexp_replace(title, rf"\b{form}(?=( [0-9 ]+ml)?$)", abbreviation)
    variant_pattern = (
        rf"\b(({'|'.join(abbreviations.values())})( [0-9 ]+ml)?|[0-9]+ ?ml)$"
    )
    ingredients = F.filter(
        parse_list_items("ingredients"), lambda item: ~item.rlike(_PROSE)
    )
    ingredients = F.sort_array(F.transform(ingredients, lambda item: F.xxhash64(item)))
    normalised = catalogue.withColumns({"title": title, "items": ingredients}).replace(
        "", None, "title"
    )
    parsed = normalised.select(
        "url",
        is_layout_a.alias("is_first"),
        F.when(
            ~is_layout_a,
            F.nullif(compact_name(normalise_text("product_name")), F.lit("")),
        ).alias("stated_brand"),
        compact_name(F.regexp_replace("title", variant_pattern, "")).alias("rest"),
        F.replace(F.regexp_extract("title", variant_pattern, 0), F.lit(" ")).alias(
            "variant"
        ),
        F.when(F.size("items") >= RECIPE_INGREDIENTS, F.col("items")).alias("recipe"),
    )
    attributes = parsed.selectExpr(
        "url",
        "stated_brand",
        "nullif(IF(is_first, rest, stated_brand || rest), '') AS name",
        "IF(name IS NULL, stated_brand, NULL) AS brand",
        "IF(name IS NULL, nullif(rest, ''), NULL) AS scent",
        "variant",
        "recipe",
    )
    tier = F.expr("2 * int(name IS NOT NULL) + int(recipe IS NOT NULL)")
    return attributes.withColumns(
        {
            "tier": tier,
            "identity": F.unhex(F.md5(F.to_json(F.struct(*attributes.columns[2:])))),
        }
    )


def _build_match_edges(named: DataFrame) -> DataFrame:
    """Return product id pairs that connect all matching anchors and link each other product to its nearest name."""
    scoped_names = named.withColumnRenamed("variant", "scope")
    canonical_products = named.groupBy("variant", F.col("name").alias("other")).agg(
        _canonical_product("recipe")
    )
    name_matches = find_fuzzy_matches(scoped_names, MAX_SLIPS).withColumnRenamed(
        "scope", "variant"
    )
    name_matches = checkpoint(
        name_matches.join(canonical_products, ["variant", "other"])
    )

    # If neither product has an ingredient list, allow an edit distance of at most 1.
    priority = F.col("leader.standing")
    is_anchor = F.col("leader.standing.tier") == _ANCHOR
    match_score = F.struct(
        is_anchor, F.when(is_anchor, -F.col("slips")), priority.alias("standing")
    )
    nearest_id = F.max(
        F.when(is_anchor | (F.col("slips") <= 1), match_score)
    ).standing.id.alias("nearest")
    enriched = LookupTable(
        name_matches.groupBy(*_SPELLING).agg(F.max("leader").alias("hub"), nearest_id),
        _SPELLING,
    ).attach(named)
    non_anchor_edges = enriched.filter(F.col("tier") < _ANCHOR).select("id", "nearest")

    # Anchors that match the same canonical product form a cluster. Edges within it cannot change the components.
    cluster_id = F.when(
        _jaccard_similarity("recipe", "hub.recipe") >= MIN_OVERLAP,
        F.col("hub.standing.id"),
    ).otherwise(F.col("id"))
    anchors = checkpoint(
        enriched.filter(F.col("tier") == _ANCHOR).select(
            *_SPELLING, cluster_id.alias("clan"), "id", "recipe"
        )
    )
    return non_anchor_edges.union(anchors.select("id", "clan")).union(
        _match_across_clusters(anchors, name_matches)
    )


def _match_across_clusters(anchors: DataFrame, name_matches: DataFrame) -> DataFrame:
    """Return all pairs of matching anchors from different clusters (the ``clan`` column)."""
    candidates = anchors.toDF("variant", "other", "rival", "partner", "held")
    block_keys = ["variant", "other", "rival"]
    blocks = name_matches.select(*_SPELLING, "other").join(
        candidates.select(*block_keys).distinct(), block_keys[:2]
    )
    repartitioned = anchors.repartition(
        get_shuffle_partitions(anchors.sparkSession), "id"
    )
    probes = checkpoint(
        LookupTable(blocks, _SPELLING).attach(repartitioned).filter("clan < rival")
    )
    candidate_lookup = LookupTable(
        candidates.join(probes.select(*block_keys).distinct(), block_keys, "semi"),
        block_keys,
    )
    return (
        candidate_lookup.attach(probes)
        .filter(_jaccard_similarity("recipe", "held") >= MIN_OVERLAP)
        .select("id", "partner")
    )


def _assign_best_matches(
    unnamed: DataFrame, members: DataFrame, brands: DataFrame
) -> DataFrame:
    """Return the ``root`` of the best-matching perfume, if any, for each product without a full name."""
    listing_count = F.sum("listings").alias("size")
    perfumes = LookupTable(
        members.groupBy("root").agg(
            _canonical_product("name", "variant", "recipe"), listing_count
        ),
        ["root"],
    )
    match_tasks = [
        lambda: _match_by_ingredients(unnamed, members, perfumes),
        lambda: _match_by_scent(unnamed, perfumes.table, brands),
    ]
    ingredient_matches, scent_matches = run_concurrently(
        members.sparkSession, match_tasks
    )
    return (
        ingredient_matches.union(scent_matches)
        .groupBy("id")
        .agg(F.max(F.struct("merit", "size", "root")).root.alias("root"))
    )


def _match_by_ingredients(
    unnamed: DataFrame, members: DataFrame, perfumes: LookupTable
) -> DataFrame:
    """Find perfumes with a compatible name and identical ingredients after removing at most one from each list."""
    scope = F.coalesce(F.nullif("variant", F.lit("")), F.lit("any"))
    join_key = F.xxhash64("scope", "rest").alias("key")
    probes = _recipe_rests(unnamed).withColumn("scope", scope)
    probes = checkpoint(
        probes.select(join_key, "rest", "id", "brand", "scent", "is_whole")
    )
    # The probe side has few checksums, so filter the candidates to those before exploding into both scopes.
    ingredient_lists = members.select("root", "variant", "recipe").distinct()
    candidates = _recipe_rests(ingredient_lists).join(
        probes.select("rest").distinct(), "rest"
    )
    candidates = candidates.withColumn(
        "scope", F.explode(F.array("variant", F.lit("any")))
    ).select(join_key, "root", "is_whole")
    candidate_lookup = LookupTable(
        candidates.groupBy("key", "root").agg(
            F.bool_or("is_whole").alias("held_whole")
        ),
        ["key"],
    )
    is_exact_match = F.bool_or(F.col("is_whole") & F.col("held_whole")).alias(
        "is_equal"
    )
    matches = perfumes.attach(
        candidate_lookup.attach(probes)
        .groupBy("id", "brand", "scent", "root")
        .agg(is_exact_match)
    )

    name = F.col("leader.name")
    length_offsets = range(-MAX_SLIPS, MAX_SLIPS + 1)
    edit_distance = F.coalesce(
        F.least(
            *[
                F.levenshtein("brand", F.left(name, F.length("brand") + offset))
                for offset in length_offsets
            ]
        ),
        F.least(
            *[
                F.levenshtein("scent", F.right(name, F.length("scent") + offset))
                for offset in length_offsets
            ]
        ),
        F.lit(0),
    )
    match_score = F.array(1.0 + F.col("is_equal").cast("int"), -edit_distance).alias(
        "merit"
    )
    return matches.filter(edit_distance <= MAX_SLIPS).select(
        "id", "root", "size", match_score
    )


def _recipe_rests(products: DataFrame) -> DataFrame:
    """Explode each ingredient list into checksums (``rest``) of the full list and of each leave-one-out subset.

    Subsets with fewer than ``RECIPE_INGREDIENTS`` ingredients are skipped.
    """
    zero = F.lit(0).cast("bigint")
    checksum = F.aggregate("recipe", zero, lambda acc, item: acc.bitwiseXOR(item))
    removable_items = F.when(
        F.size("recipe") > RECIPE_INGREDIENTS, F.col("recipe")
    ).otherwise(F.array())
    with_checksum = products.filter(F.isnotnull("recipe")).withColumn(
        "checksum", checksum
    )
    exploded = with_checksum.withColumn(
        "out", F.explode(F.array_append(removable_items, zero))
    )
    return exploded.withColumns(
        {
            "rest": F.col("checksum").bitwiseXOR(F.col("out")),
            "is_whole": F.col("out") == zero,
        }
    )


def _match_by_scent(
    unnamed: DataFrame, perfumes: DataFrame, brands: DataFrame
) -> DataFrame:
    """Find perfumes of the same form and size whose name is a known brand followed by the product's scent."""
    name = F.col("leader.name")
    split_pos = F.col("at")
    join_keys = ["scent", "variant"]
    max_brand_length = brands.agg(F.max(F.length("brand"))).first()[0] or 1
    name_splits = perfumes.withColumn(
        "at",
        F.explode(
            F.sequence(F.lit(1), F.least(F.length(name), F.lit(max_brand_length)))
        ),
    )
    split_cols = {
        "brand": F.left(name, split_pos),
        "scent": F.substr(name, split_pos + 1),
        "variant": F.col("leader.variant"),
    }
    matching_splits = name_splits.withColumns(split_cols).join(
        unnamed.select(*join_keys).distinct(), join_keys
    )
    candidates = (
        LookupTable(brands, ["brand"])
        .attach(matching_splits, "semi")
        .select(*join_keys, "root", "size", "leader")
    )
    candidate_lookup = LookupTable(candidates, join_keys)

    similarity = _jaccard_similarity("recipe", "leader.recipe")
    confirmed_matches = candidate_lookup.attach(
        unnamed.filter(F.isnotnull("recipe"))
    ).filter(similarity >= MIN_OVERLAP)
    candidate_counts = candidate_lookup.table.groupBy(*join_keys).agg(
        F.min("root").alias("root"), F.count("*").alias("size")
    )
    unique_matches = unnamed.filter(F.isnull("recipe")).join(
        candidate_counts.filter("size = 1"), join_keys
    )
    output_cols = ["id", "root", "size"]
    return confirmed_matches.select(
        *output_cols, F.array(F.lit(0.0), similarity)
    ).union(unique_matches.select(*output_cols, F.array(F.lit(0.0))))


def _canonical_product(*columns: str) -> Column:
    """Return an aggregate expression that selects the most complete product, breaking ties by listing count."""
    return F.max(F.struct("standing", *columns)).alias("leader")


def _jaccard_similarity(left_col: str, right_col: str) -> Column:
    return F.array_size(F.array_intersect(left_col, right_col)) / F.array_size(
        F.array_union(left_col, right_col)
    )

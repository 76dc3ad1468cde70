"""Tests for extraction, the catalogue, allergens, embeddings, pricing and matching, using synthetic pages."""

import numpy as np
import pandas as pd
import pytest

from tabinsight.operators.html_fields import ElementSelector, extract_fields
from tabinsight.plans.perfume import (
    catalogue,
    extraction,
    jobs,
    matching,
    pricing,
    queries,
)
from tabinsight.sources.schemas import TABLE_SCHEMAS
from tabinsight.sources.sinks import OutputFolder
from tabinsight.sources.tables import create_literal_df, read_table
from tests.support.brute_force import Document
from tests.support.compare import (
    as_pandas,
    assert_rows,
    read_csv_records,
    collect_sorted_rows,
)
from tests.support.tables import day, make_layout_a_page, make_layout_b_page, read_rows


def fetched(spark, pages):
    """Build a DataFrame of successful fetches with increasing timestamps from ``(url, layout, html)`` tuples."""
    rows = [
        (i, url, layout, day(i), 200, html)
        for i, (url, layout, html) in enumerate(pages)
    ]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["product_pages"])


def test_extract_fields_handles_malformed_html(spark):
    box = ElementSelector("div", has_class="box")
    rules = {
        "box": box,
        "inside": ElementSelector("p", inside=box),
        "after": ElementSelector("p", after=box),
    }
    cases = {
        None: (None, None, None),
        "<DIV CLASS=box>a &amp; <P>b</P></DIV>": ("a & b", "b", "b"),
        "<p>0</p><div class='x box'></div><p>1</p>": ("", None, "1"),
        '<div class="boxed Box" data-class="box"><p>a</p></div>': (None, None, None),
        '<div title="a > b" class="box">1 < 2<br>3</div>4': ("1 < 23", None, None),
        '<main><div class="box"><p>a<b>b</main>c': ("ab", "ab", "ab"),
        '<div class="box"><div>a</div></span>b</div>c': ("ab", None, None),
        '<div class="box">a<!-- <p>x</p> --><script>"</div><p>"</script>b</div>': (
            "ab",
            None,
            None,
        ),
        '<div class="box">a<STYLE media=x><p>&amp;</style>b</div>': (
            "a<p>&amp;b",
            None,
            None,
        ),
        '<div class="box"/><p>a': ("", None, "a"),
        '<div class="box">&#'
        + "9" * 5_000
        + ";": ("\N{REPLACEMENT CHARACTER}", None, None),
        '<div class="box">a<!-- <p>cut': ("a", None, None),
        '<div class="box">a<p class="cut': ("a", None, None),
        '<div class="box">'
        + "<b>" * 50_000
        + "</i>" * 50_000
        + "deep": ("deep", None, None),
    }
    actual_df = extract_fields(
        create_literal_df(spark, enumerate(cases), "id int, html string"), rules
    )
    assert_rows(actual_df, [(i, *texts) for i, texts in enumerate(cases.values())])


def test_extract_fields_matches_standard_parser_on_stored_pages(spark, medium_dir):
    rules = {
        name: rule
        for layout in extraction.LAYOUTS.values()
        for name, rule in layout.rules.items()
    }
    actual_df = extract_fields(
        read_table(spark, medium_dir, "product_pages").select("fetch_id", "html"), rules
    )
    documents = {
        page["fetch_id"]: Document(page["html"])
        for page in read_rows(medium_dir, "product_pages")
    }
    assert_rows(
        actual_df,
        [
            (key, *map(document.text, rules.values()))
            for key, document in documents.items()
        ],
    )

    expected = []
    for page in read_rows(medium_dir, "pages"):
        texts = map(Document(page["html"]).text, queries.ARTICLE_RULES.values())
        expected.append((page["page_id"], *[text and text.strip() for text in texts]))
    assert_rows(queries.page_field_extraction(spark, medium_dir), expected)


def test_missing_elements_get_specific_placeholders_and_are_counted(spark, output):
    incomplete_page = (
        make_layout_b_page("", "", "£1", "£2", "x")
        .replace("discount-max", "other")
        .replace("<p>x</p>", "")
    )
    pages_df = fetched(
        spark,
        [
            ("u", "a", make_layout_a_page('&nbsp;A, "B"\n c\\&thinsp;', "", " Aqua ")),
            (
                "u",
                "a",
                '<div class="price_redesign price" id="PDP_productPrice"></div><h3 id="product_ingredients">',
            ),
            ("u", "a", None),
            (
                "v",
                "b",
                make_layout_b_page(" Brand ", " Scent ", " £1", "£2 ", " Aqua "),
            ),
            ("v", "b", '<h2 class="font-semibold"></h2>' + incomplete_page),
            ("v", "b", ""),
        ],
    )
    no_name = "Product name not found"
    no_section = "Ingredients section not found."
    expected_a = [
        (0, 'A, "B"\n c\\', "Aqua", ""),
        (1, no_name, "Ingredients not found", "Price not found"),
        (2, no_name, no_section, "Price not found"),
    ]
    expected_b = [
        (3, "Brand", "Scent", " £1 - £2 ", "Aqua"),
        (4, no_name, "", "Price not found", "Ingredients not found"),
        (
            5,
            no_name,
            "Product description not found",
            "Price div not found",
            no_section,
        ),
    ]
    for layout, expected in (("a", expected_a), ("b", expected_b)):
        products_df = jobs.export_products(pages_df, output, layout)
        assert_rows(products_df, expected)
        assert read_csv_records(
            output.path("products"), products_df.columns[1:]
        ) == sorted(row[1:] for row in expected)

    counts = {
        row[:2]: row[2:6]
        for row in collect_sorted_rows(
            extraction.compute_field_coverage(extraction.extract_all(pages_df))
        )
    }
    assert (
        len(counts) == 7
        and counts["a", "price"] == (3, 0, 1, 2)
        and counts["b", "price"] == (3, 1, 0, 2)
    )


def test_catalogue_ingredients_and_allergens(spark, output):
    raw_ingredients = "1,4-Dioxane;*LINALOOL* • Oak&nbsp; Moss.,,linalool"
    pages_df = fetched(
        spark,
        [
            ("gone", "a", make_layout_a_page("Old", "£9", "Linalool")),
            ("gone", "a", ""),
            (
                "one",
                "a",
                make_layout_a_page("One", "Now £1,250.50 was £30,00.", raw_ingredients),
            ),
            (
                "two",
                "b",
                make_layout_b_page(
                    "Brand", "Two", "£70", "£50", "Linalool Oxide,Résine 1, 2,A"
                ),
            ),
            ("three", "a", make_layout_a_page("Three", "£10", "Linalool")),
            ("unpriced", "a", make_layout_a_page("", "£ 5", "Oak moss")),
        ],
    )
    term_rows = [
        (" linalool ", "L"),
        ("LINALOOL", "L"),
        ("Oak Moss", "O"),
        ("oak moss", "E"),
        (None, "N"),
        ("a", None),
    ]
    terms_df = create_literal_df(spark, term_rows, TABLE_SCHEMAS["allergen_terms"])
    annotated_df = jobs.write_annotated_catalogue(pages_df, terms_df, output)
    assert_rows(
        annotated_df.drop("ingredients"),
        [
            ("gone", 1, "a", None, None, None, None, 0, None, None),
            ("one", 2, "a", "One", None, 30.0, 1250.5, 3, 3, ["E", "L", "O"]),
            ("two", 3, "b", "Brand", "Two", 50.0, 70.0, 4, 0, []),
            ("three", 4, "a", "Three", None, 10.0, 10.0, 1, 1, ["L"]),
            ("unpriced", 5, "a", None, None, None, None, 1, 2, ["E", "O"]),
        ],
    )
    ingredients_by_url = (
        as_pandas(catalogue.explode_ingredients(annotated_df), "list_position")
        .groupby("url")
        .ingredient.agg(list)
    )
    assert ingredients_by_url["one"] == ["1,4-dioxane", "linalool", "oak moss"]
    assert ingredients_by_url["two"] == ["linalool oxide", "résine 1", "2", "a"]
    assert_rows(
        catalogue.prices_by_allergen(annotated_df, terms_df),
        [
            ("E", 1, 100 / 3, 30.0, 30.0, 30.0),
            ("L", 2, 200 / 3, 20.0, 20.0, 50.0),
            ("N", 0, 0.0, None, None, 30.0),
            ("O", 1, 100 / 3, 30.0, 30.0, 30.0),
        ],
    )


def test_cooccurring_ingredients_have_similar_embeddings(spark, medium_dir):
    ingredients = as_pandas(queries.product_ingredients(spark, medium_dir))
    occurrences = pd.crosstab(ingredients.url, ingredients.ingredient)
    occurrences = occurrences.loc[:, occurrences.sum() >= 5]
    actual = as_pandas(queries.ingredient_embeddings(spark, medium_dir), "ingredient")
    assert dict(zip(actual.ingredient, actual.products)) == occurrences.sum().to_dict()

    vectors = np.vstack(actual.embedding)
    cooccurrence = (occurrences.T @ occurrences).to_numpy()
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)
    expected_cooccurrence = np.outer(actual.products, actual.products) / len(
        occurrences
    )
    is_associated = (
        (cooccurrence >= 5)
        & (cooccurrence >= 2 * expected_cooccurrence)
        & ~np.eye(len(actual), dtype=bool)
    )
    similarity = vectors @ vectors.T
    assert (
        vectors.shape[1] == 32
        and similarity[is_associated].mean()
        > similarity[cooccurrence == 0].mean() + 0.3
    )


def test_price_model_beats_mean_baseline_on_holdout_and_reloads(
    spark, medium_dir, output
):
    tables = [
        read_table(spark, medium_dir, name)
        for name in ("product_pages", "allergen_terms")
    ]
    predictions = as_pandas(jobs.predict_prices(*tables, output), "url")
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert len(test) == -(-3 * len(predictions) // 10)
    mae = (test.price - test.predicted_price).abs().mean()
    assert mae < (test.price - train.price.mean()).abs().mean()
    assert spark.read.parquet(output.path("test_scores")).first().mae == pytest.approx(
        mae
    )

    products_df = spark.read.parquet(output.path("annotated_products")).select(
        "url", "ingredients", "allergens"
    )
    unseen_df = create_literal_df(
        spark, [("new", "Unheard Of", [])], products_df.schema.toDDL()
    )
    bundle = pricing.PriceBundle.load(spark, output.path("price_model"))
    features_df = pricing.with_composition_embedding(
        products_df.union(unseen_df), bundle.embeddings
    )
    rescored_df = bundle.model.transform(features_df.dropna(subset="allergens"))
    prices = dict(rescored_df.select("url", "predicted_price").collect())
    assert [prices[url] for url in predictions.url] == list(
        predictions.predicted_price
    ) and np.isfinite(prices["new"])

    train_allergens = as_pandas(products_df).set_index("url").allergens[train.url]
    allergen_vectorizer = bundle.model.stages[1]
    assert allergen_vectorizer.vocabulary == sorted(
        set(np.concatenate(train_allergens.values))
    )

    scoring_output = OutputFolder(spark, output.path("scoring"))
    scored = as_pandas(
        jobs.score_prices(
            read_table(spark, medium_dir, "seller_pages"), scoring_output, output.root
        )
    )
    assert scored.url.is_unique and list(np.isfinite(scored.predicted_price)) == list(
        scored.ingredient_count > 0
    )
    non_null = scored.dropna()
    assert (non_null.price - non_null.predicted_price).abs().mean() < (
        non_null.price - predictions.price.mean()
    ).abs().mean()


def test_listings_match_by_exact_name_fuzzy_name_or_ingredients(spark, output):
    def make_ingredients(prefix, count=8):
        return ", ".join(f"{prefix} {i}x" for i in range(count))

    def make_listing_a(url, name, ingredients):
        return url, "a", make_layout_a_page(name, "£10", ingredients)

    def make_listing_b(url, brand, scent, ingredients):
        return url, "b", make_layout_b_page(brand, scent, "£12", "£15", ingredients)

    pages = [
        *[
            make_listing_a(
                f"a-rose{n}",
                'Léa &amp; Co "Rose" Eau de Parfum, 50 ml',
                make_ingredients("rose"),
            )
            for n in range(3)
        ],
        *[
            make_listing_b(f"b-rose{n}", "LEA AND CO", "Rose – EDP (50ml)", "")
            for n in range(3)
        ],
        make_listing_b(
            "b-rose-large", "Lea and Co", "Rose EDP 500ml", make_ingredients("rose")
        ),
        make_listing_a(
            "a-iris", "Noor Iridescent Parfum 30ml", make_ingredients("iris")
        ),
        make_listing_b(
            "b-iris", "Noor", "Irridescent P 30 ml", make_ingredients("iris", 6)
        ),
        make_listing_a("a-oud", "Noor Oud Body Mist 30ml", make_ingredients("oud")),
        make_listing_b("b-oud", "", "Oud BM 30ml", make_ingredients("oud", 7)),
        make_listing_a("a-lime", "Noor Lime Parfum 30ml", make_ingredients("lime")),
        make_listing_b("b-time", "Noor", "Time Parfum 30ml", make_ingredients("time")),
        make_listing_a("a-magnolia", "Noor Magnolia P 30ml", make_ingredients("m", 2)),
        make_listing_a("a-magnolia1", "Noor Magnlia P 30ml", make_ingredients("m", 2)),
        make_listing_b(
            "b-magnolia", "Noor", "Magnolia Parfum 30ml", make_ingredients("m", 2)
        ),
        make_listing_a("a-iris1", "Noor Iridescant P 30ml", make_ingredients("iris")),
        make_listing_b("b-iris2", "Noor", "Iridescnt P 30ml", make_ingredients("iris")),
        make_listing_a(
            "a-tuberose", "Noor Tuberose Parfum 30ml", make_ingredients("tuberose")
        ),
        make_listing_b("b-tuberose", "Noor", "Tuberse Parfum 30ml", ""),
        make_listing_a("a-tuberose2", "", make_ingredients("tuberose")),
        *[
            make_listing_a(f"a-musk{n}", "Noor Musk Parfum 30ml", ingredients)
            for n, ingredients in enumerate([make_ingredients("musk")] * 2 + [""])
        ],
        make_listing_b(
            "b-namesake", "Noor", "Musk Parfum 30ml", make_ingredients("namesake")
        ),
        ("a-blank", "a", ""),
        ("b-void", "b", ""),
    ]
    grouped = as_pandas(
        matching.group_listings(jobs.write_catalogue(fetched(spark, pages), output))
    )
    expected = grouped.groupby(grouped.url.str[2:].str.rstrip("012")).url.transform(
        "min"
    )
    assert len(grouped) == len(pages) and dict(
        zip(grouped.url, grouped.perfume_id)
    ) == dict(zip(grouped.url, expected))


def test_listings_match_when_many_perfumes_share_an_ingredient_list(spark, output):
    shared_ingredients = ", ".join(f"base {i}x" for i in range(8))
    # The misspellings are intentional, synthetic test data.
    scents = {
        **{f"amber{n}": "Amber" for n in range(3)},
        "acacia": "Acacia",
        "magnolia1": "Magnxlia",
        "magnolia2": "Magnolxa",
        "neroli1": "Nerolibloom",
        "neroli2": "Nroliblom",
        "saga1": "Xy" + "Endless tale " * 8,
        "saga2": "Endless tale " * 8,
        "tuberose1": "Tuberose",
        "vetiver": "Vetiver",
    }
    pages = [
        (
            url,
            "a",
            make_layout_a_page(f"Noor {scent} Parfum 30ml", "£10", shared_ingredients),
        )
        for url, scent in scents.items()
    ]
    pages.append(
        (
            "tuberose2",
            "b",
            make_layout_b_page(
                "", "Tuberose Parfum 30ml", "£12", "£15", shared_ingredients
            ),
        )
    )
    grouped = as_pandas(
        matching.group_listings(jobs.write_catalogue(fetched(spark, pages), output))
    )
    expected = grouped.groupby(grouped.url.str.rstrip("012")).url.transform("min")
    assert len(grouped) == len(pages) and dict(
        zip(grouped.url, grouped.perfume_id)
    ) == dict(zip(grouped.url, expected))


def test_summarise_perfumes_returns_one_record_per_perfume(spark):
    listings = [
        ("both", "a", 30.0, ["Citral", "Linalool"]),
        ("both", "a", 20.0, None),
        ("both", "b", None, ["Linalool", "Eugenol"]),
        ("one-sided", "a", 5.0, None),
        ("one-sided", "b", 6.0, []),
        ("unknown", "b", None, None),
    ]
    schema = (
        "perfume_id string, layout string, price_min double, allergens array<string>"
    )
    listings_df = create_literal_df(spark, listings, schema)
    assert_rows(
        matching.summarise_perfumes(listings_df),
        [
            (
                "both",
                2,
                1,
                20.0,
                None,
                ["Citral", "Eugenol", "Linalool"],
                ["Citral", "Eugenol"],
            ),
            ("one-sided", 1, 1, 5.0, 6.0, [], None),
            ("unknown", 0, 1, None, None, None, None),
        ],
    )


def test_stored_listing_groups_are_consistent_with_urls_and_ingredients(
    spark, medium_dir, output
):
    tables = [
        read_table(spark, medium_dir, name)
        for name in ("product_pages", "seller_pages", "allergen_terms")
    ]
    perfumes = as_pandas(jobs.integrate_perfumes(*tables, output))
    listings_df = spark.read.parquet(output.path("listings"))
    listings = as_pandas(listings_df)
    assert listings.url.is_unique and (
        perfumes.listings_a + perfumes.listings_b
    ).sum() == len(listings)

    # URLs serve as ground truth because matching does not use them. The retailers' own pages for the same
    # perfume have consecutive numbers.
    listings[["slug", "number"]] = listings.url.str.extract(
        r"/([^/]*?)(?:-|_p)(\d{7,})"
    )
    first_party = listings[
        listings.url.isin(as_pandas(tables[0].select("url")).url)
    ].astype({"number": int})
    first_party = first_party[
        first_party.product_name.notna() | (first_party.ingredient_count > 1)
    ]
    listings_a = first_party[first_party.layout == "a"]
    listings_b = first_party[first_party.layout == "b"]
    true_pairs = listings_a.assign(number=listings_a.number + 1).merge(
        listings_b, on=["slug", "number"]
    )
    matched_pairs = listings_a.merge(listings_b, on="perfume_id")
    assert (
        len(true_pairs) > 80
        and (true_pairs.perfume_id_x == true_pairs.perfume_id_y).mean() > 0.93
    )
    assert (matched_pairs.slug_x == matched_pairs.slug_y).mean() > 0.98

    ingredient_sets = (
        as_pandas(catalogue.explode_ingredients(listings_df))
        .groupby("url")
        .ingredient.agg(frozenset)
    )
    most_listed_ids = listings.set_index("url").perfume_id[
        ingredient_sets.index[
            ingredient_sets == ingredient_sets.value_counts().index[0]
        ]
    ]
    assert len(most_listed_ids) > 25 and most_listed_ids.nunique() == 1

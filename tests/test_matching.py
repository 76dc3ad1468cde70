"""Tests for perfume matching against an all-pairs reference and ground-truth groups, using synthetic listings."""

import random
from collections import defaultdict
from functools import cache
from itertools import combinations, product

from tabinsight.operators.spellings import find_fuzzy_matches
from tabinsight.plans.perfume import jobs, matching
from tabinsight.sources.tables import create_literal_df, read_table
from tests.support.compare import assert_rows, collect_sorted_rows

CATALOGUE = "url string, layout string, product_name string, product_description string, ingredients string"
SYLLABLES = ["".join(letters) for letters in product("bdklmnprstvz", "aeiou", "lnrx")]
INGREDIENTS = [
    f"{syllable}{suffix}" for syllable in SYLLABLES for suffix in ("ol", "ene")
]


@cache
def edits(a, b, allowed=2):
    """Return the edit distance if it is at most `allowed`, otherwise some value greater than `allowed`."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not allowed:
        return len(a) + len(b)
    return 1 + min(
        edits(a[1:], b, allowed - 1),
        edits(a, b[1:], allowed - 1),
        edits(a[1:], b[1:], allowed - 1),
    )


def overlap(a, b):
    return len({*a} & {*b}) / len({*a, *b}) if a and b else 0


def leave_one_out_sets(recipe):
    return (
        {
            frozenset(recipe) - {omitted}
            for omitted in [None, *(recipe if len(recipe) > 5 else [])]
        }
        if recipe
        else set()
    )


def all_pairs_groups(listings):
    """Return the expected URL groups by applying the matching rules to every pair of products."""
    urls = defaultdict(set)
    brands = {row.stated_brand for row in listings} - {None}
    for row in listings:
        urls[row.identity].add(row.url)
    products = list({row.identity: row for row in listings}.values())
    named = [row for row in products if row.name]

    def rank_key(row):
        return row.tier, len(urls[row.identity]), min(urls[row.identity])

    def name_distance(a, b):
        return edits(a.name, b.name) if a.variant == b.variant else 3

    edges = [
        (a, b)
        for a, b in combinations(named, 2)
        if name_distance(a, b) <= 2 and overlap(a.recipe, b.recipe) >= 0.5
    ]
    for a in (row for row in named if not row.recipe):
        candidates = [b for b in named if name_distance(a, b) <= (2 if b.recipe else 1)]
        edges.append(
            (
                a,
                max(
                    candidates,
                    key=lambda b: (
                        b.tier,
                        -name_distance(a, b) * bool(b.recipe),
                        rank_key(b),
                    ),
                ),
            )
        )
    components = {row.identity: [row] for row in named}
    for a, b in edges:
        if (component_a := components[a.identity]) is not (
            component_b := components[b.identity]
        ):
            component_a += component_b
            components.update({row.identity: component_a for row in component_b})
    perfumes = {
        min(min(urls[row.identity]) for row in rows): rows
        for rows in components.values()
    }

    def score_candidates(a):
        for perfume_id, rows in perfumes.items():
            canonical, size = max(rows, key=rank_key), sum(
                len(urls[row.identity]) for row in rows
            )
            splits = [
                (canonical.name[:i], canonical.name[i:])
                for i in range(len(canonical.name) + 1)
            ]
            has_similar_recipe = any(
                leave_one_out_sets(a.recipe) & leave_one_out_sets(b.recipe)
                for b in rows
            )
            if has_similar_recipe and a.variant in (None, "", canonical.variant):
                distance = min(
                    edits(a.brand or prefix, prefix) + edits(a.scent or suffix, suffix)
                    for prefix, suffix in splits
                )
                if distance <= 2:
                    yield 1 + any(
                        a.recipe == b.recipe for b in rows
                    ), -distance, size, perfume_id
            if a.variant == canonical.variant and any(
                prefix in brands and suffix == a.scent for prefix, suffix in splits
            ):
                if not a.recipe or overlap(a.recipe, canonical.recipe) >= 0.5:
                    yield 0, overlap(a.recipe, canonical.recipe), size, perfume_id

    groups = {
        perfume_id: {url for row in rows for url in urls[row.identity]}
        for perfume_id, rows in perfumes.items()
    }
    for a in (row for row in products if not row.name):
        matches = list(score_candidates(a))
        if matches and (a.recipe or len(matches) == 1):
            groups[max(matches)[-1]] |= urls[a.identity]
        else:
            groups.update(
                {a.url: urls[a.identity]}
                if a.recipe
                else {url: {url} for url in urls[a.identity]}
            )
    return groups.values()


def generate_listings(seed, num_perfumes, syllables, gaps):
    """Generate listings with URLs prefixed by their true perfume ID, skewed so one perfume has about a third of them."""
    rng = random.Random(seed)

    def random_word(num_syllables):
        return "".join(rng.choices(syllables, k=num_syllables)).title()

    def add_typo(text):
        i = rng.randrange(len(text))
        return text[:i] + rng.choice(["", text[i] * 2, "q"]) + text[i + 1 :]

    def maybe_null(text):
        return None if rng.random() < gaps else text

    brands = [random_word(3) for _ in range(8)]
    rows = []
    for perfume_id in range(num_perfumes):
        # Every seventh perfume is a size variant of the previous one, and every eleventh reuses the previous name.
        if perfume_id % 7 != 6:
            recipe = [
                "Aqua",
                "Alcohol",
                *rng.sample(INGREDIENTS[: len(syllables) * 8], rng.randint(6, 12)),
            ]
        if perfume_id % 7 != 6 and perfume_id % 11 != 10:
            name, form, size = (
                (rng.choice(brands), random_word(2)),
                rng.choice([("Parfum", "P"), ("Gift Set", "gs")]),
                30,
            )
        size += 20 * (perfume_id % 7 == 6)
        for listing_no in range(rng.randint(2, 5) if perfume_id else 2 * num_perfumes):
            typo_index = rng.randrange(6)
            brand, scent = (
                add_typo(part) if typo_index == i else part
                for i, part in enumerate(name)
            )
            items = [
                add_typo(item) if rng.random() < gaps / 3 else item
                for item in rng.sample(recipe, len(recipe))
            ]
            title = f"{scent} {rng.choice(form)} {size}ml"
            layout = rng.choice("ab")
            texts = (
                (f"{brand} {title}", None) if layout == "a" else (brand.upper(), title)
            )
            rows.append(
                (
                    f"{perfume_id}/{listing_no}",
                    layout,
                    *map(maybe_null, [*texts, ", ".join(items)]),
                )
            )
    return rows


def assert_equals_all_pairs(catalogue_df):
    groups = all_pairs_groups(matching.extract_match_attributes(catalogue_df).collect())
    expected = [(url, min(urls)) for urls in groups for url in urls]
    assert_rows(
        matching.group_listings(catalogue_df).select("url", "perfume_id"), expected
    )


def test_fuzzy_matches_equal_all_pairs_reference(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(150)]
    words += [
        prefix + "xy" * 31 + suffix
        for prefix in ("", "q", "qq")
        for suffix in ("", "a", "abc", "abcd")
    ]
    names = [(rng.choice("12"), word) for word in words]
    pairs = [
        (scope, a, b, edits(a, b))
        for (scope, a), (other, b) in product(set(names), repeat=2)
        if scope == other
    ]
    actual_df = find_fuzzy_matches(
        create_literal_df(spark, [*names, ("1", None)], "scope string, name string"), 2
    )
    assert_rows(actual_df, [pair for pair in pairs if pair[-1] <= 2])


def test_grouping_similar_and_incomplete_listings_matches_all_pairs_reference(
    spark, any_lookups
):
    assert_equals_all_pairs(
        create_literal_df(
            spark, generate_listings(2, 60, SYLLABLES[:2], gaps=0.25), CATALOGUE
        )
    )


def test_grouping_stored_listings_matches_all_pairs_reference(
    spark, medium_dir, output
):
    pages_df = read_table(spark, medium_dir, "product_pages").union(
        read_table(spark, medium_dir, "seller_pages")
    )
    assert_equals_all_pairs(jobs.write_catalogue(pages_df, output))


def test_matching_recovers_at_least_95_percent_of_ground_truth_records(spark):
    catalogue_df = create_literal_df(
        spark, generate_listings(3, 300, SYLLABLES, gaps=0.04), CATALOGUE
    )
    listings_df = catalogue_df.selectExpr(
        "*", "double(crc32(url)) AS price_min", "array(url) AS allergens"
    )
    ground_truth_df = listings_df.selectExpr(
        "*", "substring_index(url, '/', 1) AS perfume_id"
    )
    expected, actual = (
        set(
            map(
                repr,
                collect_sorted_rows(
                    matching.summarise_perfumes(grouped_df).drop("perfume_id")
                ),
            )
        )
        for grouped_df in (ground_truth_df, matching.group_listings(listings_df))
    )
    assert len(expected & actual) >= 0.95 * len(expected)

"""Tests for shuffle volume in listing matching, using synthetic listings."""

from tabinsight.operators.lookup import LookupTable
from tabinsight.plans.perfume import matching
from tabinsight.sources.tables import create_literal_df
from tests.test_matching import CATALOGUE, INGREDIENTS


def listings(spark, names, stem=""):
    recipe = ", ".join(stem + ingredient for ingredient in INGREDIENTS[:10])
    return create_literal_df(
        spark,
        [(f"u{i}", "a", name, None, recipe) for i, name in enumerate(names)],
        CATALOGUE,
    )


def test_long_ingredient_names_do_not_increase_match_attribute_size(spark, monkeypatch):
    monkeypatch.setattr("tabinsight.operators.lookup.BROADCAST_BYTES", 300)
    attributes_df = matching.extract_match_attributes(
        listings(spark, ["Acme Rose EDT 50ml"], stem="methyl" * 10)
    )
    assert (
        LookupTable(attributes_df, ["url"]).is_small
        and len(attributes_df.first().recipe) == 10
    )


def test_recipe_join_keys_are_deduplicated_across_spelling_variants(spark, monkeypatch):
    key_dfs, build_keys = [], matching._recipe_rests
    monkeypatch.setattr(
        matching,
        "_recipe_rests",
        lambda df: key_dfs.append(build_keys(df)) or key_dfs[-1],
    )
    names = [None, *(f"Acme Ros{letter} EDT 50ml" for letter in "abcdef")]
    assert [
        row.perfume_id
        for row in matching.group_listings(listings(spark, names)).collect()
    ] == ["u0"] * 7
    assert [key_df.count() for key_df in key_dfs] == [11, 11]

"""Perfume allergen and price analysis based on two retailers' stored product pages."""

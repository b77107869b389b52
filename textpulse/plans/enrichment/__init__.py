"""Enrich posts and comments using the curated word lists."""

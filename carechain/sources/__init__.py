"""Readers for raw feeds and curated tables, and writers for every output."""

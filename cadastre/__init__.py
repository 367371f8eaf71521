"""Spark jobs that turn monthly bulk dumps of a public company registry into curated tables."""

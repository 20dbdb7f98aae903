"""Reusable DataFrame steps: cleaning and first-arrival dedup, yearly revenue, credits,
and distributed positions."""

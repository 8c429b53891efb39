"""Reusable DataFrame steps: HTML extraction, fetch outcomes and gates, dedup, joins."""

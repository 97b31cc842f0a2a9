"""Reusable DataFrame operators: relational picks, distributed ranking, statistics and geography."""

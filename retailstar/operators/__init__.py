"""Operators the shop's jobs compose: dense surrogate keys, size-checked
joins, data-quality checks and change-feed handling (netting, applying,
capturing)."""

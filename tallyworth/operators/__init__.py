"""Reusable DataFrame operators, and the holdings, history and price reports built on them."""

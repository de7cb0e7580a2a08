"""Warehouse queries for the portfolio site: lots, portfolios and display prices."""

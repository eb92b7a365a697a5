"""Exact evaluation metrics for any table of predictions.

Every function takes an optional ``weight`` column, for tables in which one row represents several identical rows.
"""

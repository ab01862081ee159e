"""Generic DataFrame operators: filters, keys, joins, measures and key checks.

They take column names and know nothing about road safety.
"""

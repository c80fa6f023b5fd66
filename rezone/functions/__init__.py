"""Column expressions and small array helpers for numbers, text, encodings and geometry.

Functions ending in ``_sql`` return SQL strings, so they can be embedded in SQL lambda expressions.
"""

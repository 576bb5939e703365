"""Preparation of text, page and vector tables for language-model training.

Each module holds one operator and the job that applies it to a whole table. Operators take
the table's columns by name and never touch other columns, so inputs may carry any extras.
"""

"""Operators for preparing language-model training text on Spark.

Every module holds one operator with its own general interface; ``jobs`` runs
them over a folder of tables.
"""

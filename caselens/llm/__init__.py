"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and a thin job
``(spark, folder) -> DataFrame`` that runs it over whole tables.  Nothing else
in the library imports this package.
"""

"""Corpus preparation for language-model training, as Spark jobs.

Every module holds one operator over a DataFrame of texts; ``queries`` binds
them to a folder of tables. Nothing else in the library imports this package.
"""

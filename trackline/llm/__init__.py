"""Operators that prepare text for language-model training.

Each module holds one operator over a table of texts, with a function of
(spark, tables folder) that applies it to a whole table. Nothing else in the
library depends on this package.
"""

"""Preparation of text corpora for language-model training: one module per operation.

Nothing else in the library imports this package. Each module has an operator with its own general
interface (tables in, tables out) and thin job functions of ``(spark, source_dir)`` that apply it
to the stored tables.
"""

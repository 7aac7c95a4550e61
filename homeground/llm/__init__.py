"""Operators that turn crawled pages and raw documents into training text for language models.

The rest of the library does not depend on this package. `jobs` applies each operator to its table.
"""

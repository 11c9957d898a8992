"""Turn web pages and raw documents into training data for language models.

Each operator is a module of DataFrame functions; ``jobs`` applies them to a directory of tables.
Nothing else in the library depends on this subpackage.
"""

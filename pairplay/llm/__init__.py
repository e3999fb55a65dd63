"""Text preprocessing for language model training.

Each operator is a module of DataFrame functions, and ``queries`` applies them to a data directory.
Nothing else in the library depends on this package.
"""

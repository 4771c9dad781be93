"""Operators that prepare web-scale text for language-model training.

Nothing else in the library imports this subpackage.
"""

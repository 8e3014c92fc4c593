"""Operators that turn crawled pages and documents into training data for language models."""

from marketlake.session import pickle_module_by_value

pickle_module_by_value(__name__)

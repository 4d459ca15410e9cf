"""Operators that turn crawled pages, documents and chats into training data for language models.

Each operator takes DataFrames and returns a DataFrame; `queries` applies them to a directory of
tables. Operators select input columns by name and ignore all others, regardless of their names.
Row filters such as `drop_...` return the retained rows with exactly the input's columns.
"""

from pyspark import cloudpickle

import fundamill

# Pickle the package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(fundamill)

"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

Each operator selects only the columns it needs, so extra input columns never collide with the ones it creates.
"""

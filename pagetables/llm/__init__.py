"""Operators that prepare text for training language models.

Every operator is a function over DataFrames with its own parameters and real
outputs.  :mod:`pagetables.llm.queries` applies them to whole tables.
"""

"""Preparing text collections for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each one to the stored ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

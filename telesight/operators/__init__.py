"""DataFrame operators of the viewing, search, genre and trend pipelines.

The ``.sql`` files beside the modules state in plain SQL what some of the
queries return, for comparison in tests.
"""

"""Detail rows and intermediate aggregates for debugging unexpected results of the standard queries.

These jobs are short enough to read directly from a data directory, without separate transforms.
"""

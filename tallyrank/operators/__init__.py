"""Reusable DataFrame transformations.

Many operators take ``by``: grouping columns that identify independent problems (chambers, resamples,
graph snapshots), so that a single Spark job can process all of them.
"""

"""Data sources and sinks: topics, CSV history, the lake, result tables and saved models.

Every location is a Hadoop URI. Nothing in this package deletes or overwrites data: a new version
is written alongside the old one and then marked as current.
"""

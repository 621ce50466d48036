"""Batch jobs that read from and write to storage locations, and the pipelines that combine them."""

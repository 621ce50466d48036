"""Row-level column expressions for numbers, timestamps, JSON messages and text lines."""

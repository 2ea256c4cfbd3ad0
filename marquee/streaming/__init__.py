"""Structured Streaming jobs that incrementally update tables from request feeds.

Late-arriving requests are always processed, so state cannot be evicted with a watermark. Each job
instead stores its state in tables, which are committed atomically with its output.
"""

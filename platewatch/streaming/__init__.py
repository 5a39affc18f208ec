"""Structured Streaming jobs that update tables incrementally as records arrive.

Each job turns a streaming DataFrame into a `DataStreamWriter`, and `runner.run_stream` runs it.
Records can be years late and duplicates can arrive months apart, so no job sets a watermark and
late data is never dropped. Every job resumes from its checkpoint without data loss or duplicates.
"""

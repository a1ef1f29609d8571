"""Structured Streaming jobs that keep tables up to date as reports and revisions arrive.

Reports can arrive months late and must still be processed, so no job sets a watermark. Each job
stores its tables and streaming checkpoint in one output directory and resumes from there.
"""

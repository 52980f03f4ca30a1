"""Structured Streaming versions of the ingest, quarantine and combine steps.

Fact files arriving in a folder are picked up as a stream. Every stream keeps
its progress in a checkpoint under the shared folder, so a stopped job
resumes where it left off without losing or repeating rows.
"""

"""Incremental processing of sales lines with Structured Streaming.

Both jobs read new extract files from a landing folder, clean each line exactly
as the silver sales model does, and keep their progress in a checkpoint folder
so a stopped job resumes where it left off without losing or repeating lines.
"""

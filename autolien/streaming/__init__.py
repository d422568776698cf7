"""Incremental jobs over registration sheets that arrive as files.

Each job reads the arrival folder with Structured Streaming, keeps its
progress and state in a checkpoint folder, and can be stopped and restarted
at any point: a restart neither drops nor repeats a file.
"""

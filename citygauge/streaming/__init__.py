"""Structured Streaming jobs.

Each takes a session, the folder of input tables, and optionally an output folder, a restart
folder and a `Pace`. It returns what it has written, over all runs with that restart folder.
"""

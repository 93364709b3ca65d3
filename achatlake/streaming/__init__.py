"""Structured Streaming jobs over landing folders.

Each job keeps its progress in a checkpoint folder, so it can be stopped and
restarted any number of times without losing or repeating rows. The
``available_now`` trigger processes whatever has landed and stops, which
suits scheduled runs; pass a processing-time trigger for a continuous job.
"""

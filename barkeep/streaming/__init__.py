"""Structured Streaming jobs: staging landings, merging staged rows, run-state upkeep.

Each stream reads files as they arrive, processes every micro-batch with the
same operators the batch jobs use (``foreachBatch``), checkpoints its progress
and writes idempotently, so a restart from the checkpoint neither loses nor
repeats work.
"""

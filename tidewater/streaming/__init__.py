"""Structured Streaming forms of the jobs.

Streams read topic dumps or log files as they appear (``readStream``), keep
their progress and state in a checkpoint folder, and write through
``foreachBatch`` into keyed tables whose batch folders make a replayed
micro-batch harmless.
"""

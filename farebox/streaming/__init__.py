"""Structured Streaming jobs over arriving monthly files and API pages.

Every job reads a file stream with a declared schema, keeps its progress in
a checkpoint folder and writes through ``foreachBatch`` in a way that is
safe to replay: a restarted job re-runs the last unfinished batch with the
same id and produces the same output. ``trigger(availableNow=True)``
processes what has arrived and stops; a scheduler may start it again at
any time, or use a processing-time trigger to keep it running.
"""

"""Structured Streaming versions of the ticket and survey jobs.

Each job reads a raw table as a file stream, keeps its state in a
checkpoint folder, and writes its result to a stored table from
``foreachBatch``, so a restarted query resumes from the last committed
micro-batch without losing or double-counting rows.  No watermark is set:
late rows are never dropped, so state grows with the distinct keys seen.
"""

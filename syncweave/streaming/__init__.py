"""Structured Streaming jobs: change counts, run status, feed ingest, queue replay and continuous sync.

Sources are folders where Parquet files land; intake per micro-batch is capped with
``maxFilesPerTrigger``.  Offsets, not event times, decide what has been read, so a late row
is never dropped, and no job sets a watermark on the change log.  Sinks are written once
per micro-batch id: a replayed batch whose output completed is skipped, and readers take one
completed attempt per batch, so nothing is counted twice.
"""

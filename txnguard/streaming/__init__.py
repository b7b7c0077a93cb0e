"""Structured Streaming jobs: alerts, ensemble scoring and running monitoring counts.

Each job builds its per-row plan with the same operators as the batch jobs, so a stream
and a batch over the same records give the same rows. Sinks are Parquet tables with one
stable checkpoint each; a restart resumes from the last committed batch.
"""

"""Structured Streaming versions of the incremental jobs.

Each job reads its source table as a file stream, applies micro-batches with
``foreachBatch`` into versioned Parquet state (see ``state``) and, with the
``availableNow`` trigger, returns the final table.  Checkpoints and state
live under ``spark.checkpoint.dir`` so a restarted job resumes where it
stopped and a replayed batch changes nothing.
"""

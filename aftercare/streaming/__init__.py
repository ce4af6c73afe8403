"""Structured Streaming jobs that process incoming discharge forms.

Each job reads new Parquet files from ``inbox_dir`` (default: the ``shift_rows`` table), at most
``files_per_batch`` per micro-batch. It runs until all available input is processed, or indefinitely if
``continuous``, then returns its output table. Restarting with the same ``output_dir`` resumes from the checkpoint.

There is no watermark, because late forms must never be dropped. As a result, output does not depend on
batch boundaries, arrival order or restarts, and state grows with the number of forms.
"""

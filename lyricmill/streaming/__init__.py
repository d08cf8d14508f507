"""Streaming jobs that incrementally update stored tables as input files arrive.

Each run processes the files that have arrived since the previous run and returns the stored table.
Checkpoints are kept in the output folder, so a run on the same folder resumes where the last one
stopped, with exactly-once semantics. No job sets a watermark, so late rows are always processed.
"""

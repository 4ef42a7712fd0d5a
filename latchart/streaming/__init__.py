"""Structured Streaming jobs over the live log and landing export files.

Every job takes its source folder, output folder and checkpoint folder as
arguments and returns the started `StreamingQuery`.  Progress lives in the
checkpoint folder, so a stopped job restarted with the same folders resumes
where it stopped, and the sinks are exactly-once: file sinks commit through
their own log, and keyed sinks upsert whole rows so a replayed batch rewrites
the same values.
"""

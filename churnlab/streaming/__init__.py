"""Structured Streaming jobs over commit and location-event streams.

Each job is split in two: a transformation from a streaming DataFrame to a
streaming DataFrame (usable on a batch DataFrame too, for backfills), and a
``run_*`` function that attaches a source, a checkpointed sink and a
trigger.  Event time is the committer date; windowed jobs use a watermark
and append output, so a window is written once, when it is complete.
"""

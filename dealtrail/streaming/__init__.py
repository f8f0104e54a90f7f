"""Tables maintained incrementally by Structured Streaming jobs.

About 10% of events arrive up to a month late, and a few are future-dated. A watermark would drop
valid events, so none is used. Late events update the stored rows instead.
"""

"""Structured Streaming jobs: windowed counts, watch time, leaderboards, ingests.

Each job is split into a transformation (streaming DataFrame in, streaming
DataFrame out -- it also accepts a batch DataFrame) and a runner that adds the
sink, the checkpoint and the trigger.
"""

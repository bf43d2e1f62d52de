"""Structured Streaming jobs. Each takes a streaming DataFrame, a sink folder, a checkpoint
folder and a trigger, and returns the started ``StreamingQuery``; the transforms are the same
functions the batch jobs use."""

"""Structured Streaming: trace-event captures and histograms (``events``),
checkpointed sinks and named sessions (``runner``) and the customer update
stream (``updates``)."""

"""Tables updated incrementally with Structured Streaming.

The streams use no watermarks, because a row or its duplicate may arrive weeks late and must still be
counted exactly once. Results are therefore independent of arrival order and micro-batch boundaries.
"""

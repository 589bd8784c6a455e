"""Structured Streaming jobs over the activity feed and the scoring requests.

Each job stores its checkpoint and tables under ``output``. By default it processes all available
data, stops, and returns its result table; rerunning with the same ``output`` resumes from the
checkpoint. Results are exactly-once regardless of arrival order, batching or restarts.
"""

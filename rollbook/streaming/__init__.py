"""Structured Streaming jobs that consume a feed and publish after every micro-batch.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. No job sets a
watermark, so late records are never dropped.
"""

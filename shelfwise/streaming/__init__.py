"""Reports maintained incrementally with Structured Streaming.

Stock and monetary totals must include arbitrarily late data, so no job uses a watermark. Each job
stores its checkpoint and tables in one folder; when restarted on that folder, it resumes with
exactly-once semantics.
"""

"""Streaming jobs that incrementally update tables as files arrive.

Order lines can arrive weeks late and must still be counted, so no job uses a watermark. Results are
independent of arrival order and batch boundaries, and every job resumes exactly where it stopped.
"""

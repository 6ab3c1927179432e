"""Structured Streaming jobs that update tables incrementally as source files arrive.

Late data must not be dropped, so there are no watermarks and state is retained indefinitely,
in RocksDB rather than on the heap. Every job resumes from its checkpoint on restart.
"""

"""Streaming jobs that incrementally update stored tables as files arrive.

They accept arbitrarily late data, so they use no watermark and keep no state on executors. All
state lives in the stored tables, which each micro-batch updates and commits.
"""

"""Structured Streaming jobs that incrementally update stored tables as new files arrive.

Every job produces the same table as its batch counterpart, regardless of arrival order or
micro-batch boundaries. The sources have no event time and rows may arrive years late, so no
watermarks are used: the state is one small row per player, retained indefinitely.
"""

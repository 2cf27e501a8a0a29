"""Structured Streaming jobs that incrementally update output tables as files arrive.

Station data can arrive weeks late and out of order, so the jobs use no watermarks: late rows are
never dropped, and the final tables do not depend on arrival order.
"""

"""Incremental jobs that keep stored tables up to date.

Each call processes the available data and returns, so it can be scheduled. Exports contain rows of
any age, so no job sets a watermark: late data is never dropped, and state is retained indefinitely.
"""

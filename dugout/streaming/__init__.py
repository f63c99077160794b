"""Structured Streaming jobs that update tables as downloads arrive.

Providers correct games weeks later, so no job uses a watermark and late data is never dropped. Results are
independent of batch boundaries, arrival order and restarts. State grows throughout a season, so start each
season with a new output directory.
"""

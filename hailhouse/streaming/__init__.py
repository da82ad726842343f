"""Structured Streaming jobs that process files as they land in the raw zone.

Each job stores its checkpoint in the lake and can be stopped and restarted at any time.
None uses a watermark: a taxi meter whose clock is decades ahead would make all other trips late.
"""

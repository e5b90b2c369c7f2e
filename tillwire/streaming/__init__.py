"""Incremental jobs built on Structured Streaming.

Each call processes the input files added since the last call with the same ``output_dir``,
updates the output table and returns it. No watermark is set, because late data must always
be included.
"""

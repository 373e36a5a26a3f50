"""Readers and writers at the edges of the pipeline: raw wage files, permit
reports and workbooks, the cache listing, the lake, stores and marts."""

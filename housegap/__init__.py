"""housegap: metro wage growth versus housing supply, as Spark jobs.

The package ingests quarterly wage files and monthly building-permit reports
(fixed-width text and workbook grids), rolls them up into inflation-adjusted
annual series per metro, computes the annual zoning-pressure index and the
cumulative structural gap, checks data quality, and keeps annual stores, a
raw-file lake and four marts up to date incrementally.

Every operator is a function from DataFrames to a DataFrame; I/O sits at the
edges (``housegap.sources``) and the runnable jobs live in ``housegap.plans``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

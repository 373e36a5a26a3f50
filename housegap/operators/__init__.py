"""DataFrame-to-DataFrame operators of the analysis: panels, series, indices,
reports, quality checks and incremental maintenance."""

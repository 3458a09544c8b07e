"""DataFrame-to-DataFrame operators: reshaping, dimensions, checks, incremental loads, versions and analysis."""

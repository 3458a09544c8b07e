"""The athletics warehouse jobs, each a function of (spark, folder of input tables)."""

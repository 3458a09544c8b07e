"""starload: star-schema loading and analysis on Spark.

The package turns wide yearly score files, a school directory (as CSV snapshots or
stored web pages) and a sport lookup into a star schema with stable surrogate keys,
checks keys, references and types before anything is written, loads the tables in
full, incrementally or from a file stream, and answers the question the warehouse
is built for: do teams in contact sports have lower academic scores?

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst can prune, push down and pipeline them.  Importing the
package does no I/O.
"""

__version__ = "0.1.0"

"""shelfmetrics: store sales and daily stock analytics on Spark.

The package is a set of DataFrame-to-DataFrame functions. ``sources`` reads and
writes the retail tables, ``functions`` holds column expressions, ``operators``
holds reusable relational building blocks (versioned de-duplication, calendar
spines, ordered running sums, sized broadcasts), ``plans`` holds the analyses,
checks, measures and models, and ``streaming`` holds the incremental jobs.
"""

__version__ = "0.1.0"

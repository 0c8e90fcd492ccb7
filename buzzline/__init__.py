"""buzzline: Spark jobs that prepare forum discussion and search-interest data for analysis.

Two families of work run as lazy DataFrame plans:

* forum linking -- clean crawled posts and comments, pair every post with the comments
  written inside a window after it, and profile the threads, and
* search-interest rescaling -- stitch month-by-month daily extracts of a series into one
  daily series weighted by the series' long-range coarse extract.

Everything is expressed with built-in Spark SQL functions so that Catalyst can prune,
push down and plan the shuffles; nothing is collected on the driver.
"""

__version__ = "0.1.0"

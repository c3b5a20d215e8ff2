"""hirelens: a Spark-native job-postings warehouse and analytics library.

The library turns stored job-board pages and scraped posting batches into a
clean posting table, loads it into a star schema with stable surrogate ids and
answers demand, pay, employer, geography and trend questions as DataFrames.

Layout:

* ``functions``  Column -> Column building blocks (text, dates, salary, JSON-LD).
* ``operators``  reusable DataFrame -> DataFrame operators (first record per key,
  dense ids, exact quantiles, pair counts, connected components, fuzzy pairs).
* ``sources``    table readers, the versioned warehouse store and file sinks.
* ``plans``      the jobs: extraction, cleaning, loading, views, dashboards,
  report measures, analyses and exports.
* ``streaming``  Structured Streaming jobs over arriving scrape batches.
"""

__version__ = "0.1.0"

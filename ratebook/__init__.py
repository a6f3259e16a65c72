"""ratebook: daily exchange-rate bulletins turned into typed tables, checks and weekly marts on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   reading the stored tables with their declared schemas, and landing bulletins;
* ``functions`` column expressions (calendar, exact decimal means, strict parsing);
* ``operators`` the relational building blocks (bulletin parsing, weekly averages, checks, reports);
* ``plans``     end-to-end jobs over a store (backfill, increment, refresh, model rebuild, merges);
* ``streaming`` Structured Streaming versions of the loads.
"""

__all__ = ["schemas", "session"]

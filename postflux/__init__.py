"""postflux: Spark jobs for streams and tables of short social posts.

The package reads raw JSON posts from files or a message topic, filters them by
language, location and keyword, keeps running hashtag totals with a live top-k
snapshot, and scores post text against positive and negative word lists to
build a sentiment time series.  Every operator is a DataFrame -> DataFrame
function built from Spark SQL expressions, so the same code serves stored
history (batch) and live, checkpointed streams.

Layout:

* ``functions`` - column expressions (text cutting, JSON acceptance, time buckets)
* ``sources``   - declared schemas, table and stream readers, the word lists
* ``operators`` - filters, hashtag counting and ranking, sentiment scoring,
  bounded-memory summaries
* ``streaming`` - streaming jobs, sinks and the per-batch SQL hook
* ``plans``     - named jobs that read the stored tables of a data folder
"""

__version__ = "0.1.0"

"""tidepool: event-stream, message-log and document-collection analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions:

* ``tidepool.sources``   - readers for log tables, landed text files and document collections,
  in batch and as Structured Streaming sources;
* ``tidepool.functions`` - column expressions (tokenizers, UTF-8 repair, time parsing, JSON codecs);
* ``tidepool.operators`` - windows, sessions, ordered prefix sums, rankings, facets, joins,
  document mutations and offset bookkeeping;
* ``tidepool.streaming`` - restartable streaming jobs (checkpointed state, idempotent sinks);
* ``tidepool.plans``     - the named jobs, each a function of ``(spark, folder)`` that reads the
  tables it needs from ``folder`` and returns a DataFrame.
"""

__version__ = "0.1.0"

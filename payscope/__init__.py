"""payscope: card-payment anomaly scoring and monitoring on Apache Spark.

The package turns raw payment messages (bytes from a message broker) into
scored, validated, time-partitioned tables and answers monitoring questions
over them: throughput, anomaly rates, recent alerts, per-user history and
model quality.  Every operation is a plain ``DataFrame -> DataFrame``
function, so the same code serves batch backfills and Structured Streaming.

Layout:

* ``sources``   -- readers and writers: broker messages, date-partitioned
  stores, JDBC tables, saved models.
* ``functions`` -- column-level helpers (JSON decoding, event-time parsing,
  exact rounding, JSON envelopes).
* ``operators`` -- the DataFrame operators: decode, validate, conform,
  de-duplicate, score (threshold, isolation forest, recurrent model),
  aggregate, rank.
* ``plans``     -- named jobs that read a folder of tables and return one
  result DataFrame each.
* ``streaming`` -- Structured Streaming pipelines and the audited sink.
"""

__version__ = "0.1.0"

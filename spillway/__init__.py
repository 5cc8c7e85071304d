"""spillway: keyed tables with large text and binary values, on Spark.

The library loads, validates and updates keyed tables whose rows may carry
wide strings and large binary payloads. It measures row widths against a row
size limit, moves values that do not fit into a chunked side table and
restores them byte for byte, reports on file layout and storage footprint,
and filters and counts streams of server trace events.

Subpackages:

* ``sources``   - declared schemas, batch and streaming readers
* ``functions`` - column expressions (byte sizes, text helpers, durations)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming captures, histograms and appliers
"""

__version__ = "0.1.0"

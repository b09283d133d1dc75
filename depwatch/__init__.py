"""depwatch: watch deposit addresses and report their new transactions, on Spark.

Subpackages:

* ``functions``: column functions (status parsing, message shaping, index naming).
* ``operators``: DataFrame operators (topic decoding, detection, lookups, graphs).
* ``sources`` / ``sinks``: tables, topics, status files and their writers.
* ``streaming``: sources, stores and state that streaming jobs share.
* ``plans``: complete jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

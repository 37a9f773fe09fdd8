"""logtally: search-log and word-frequency analytics as Spark DataFrame jobs.

The package is organised by layer:

* ``sources`` and ``sinks`` read and write tables, text files, SequenceFiles and
  JDBC databases.
* ``functions`` holds column expressions (splitting, validation, segmentation).
* ``operators`` holds table operators: projections, joins, aggregates, ranking and
  partition control.
* ``plans`` holds the end-to-end jobs built from them.
* ``streaming`` holds the incremental versions of the jobs.

Every function returns a lazy DataFrame; nothing collects table data to the
Spark driver unless its size is bounded and checked first.
"""

__version__ = "0.1.0"

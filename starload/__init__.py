"""starload: Spark jobs that turn raw arrival records, city demographics, airport
lists and code-list description files into a checked star schema, and report on it.

Sub-packages:

* ``functions`` -- ``Column -> Column`` helpers (date decoding, code decoding, label text).
* ``sources``   -- readers and writers (Parquet, CSV, label text, path tables, JDBC).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (casts, dedup, keys, checks,
  code-list extraction, graph linking).
* ``plans``     -- whole jobs over a folder of input tables, one function per report or load.
* ``streaming`` -- Structured Streaming versions of the fact load and of live counts.
"""

__version__ = "0.1.0"

"""cairn: batch and streaming analytics jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   -- readers for delimited text, JSON lines, plain text, columnar files,
  images, whole binary files, catalog tables, views and JDBC databases;
* ``sinks``     -- publishing to Parquet/ORC/Avro folders, catalog tables and JDBC;
* ``functions`` -- column expressions: strict date and number parsing, integer division;
* ``operators`` -- reusable DataFrame -> DataFrame steps (filters, lookups, grouped
  counts, ordered arrays, user functions, category indexing, correlation);
* ``plans``     -- the analytics jobs over the fire-call, flight, sensor, account,
  candy, blog, text and camera tables;
* ``streaming`` -- Structured Streaming jobs with checkpointed, restartable sinks.
"""

__version__ = "0.1.0"

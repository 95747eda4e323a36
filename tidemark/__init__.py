"""tidemark: land, stream, clean, report and clone asset readings on Spark.

Sub-packages:

* ``sources``   landing-zone CSV files (batch and stream) and property sales;
* ``functions`` column expressions (UTC time buckets, id numerals, names);
* ``operators`` cleaning, selections, aggregations and quality reports;
* ``tables``    namespaces, tables, shallow and deep clones, deletes;
* ``streaming`` the exactly-once ingest stream and its batch audit;
* ``plans``     end-to-end jobs: exploration, sandboxes, user namespaces.
"""

__version__ = "0.1.0"

"""threadloom: Spark jobs that turn landed JSON from threaded discussion sites into clean tables.

The library is organised as:

* ``sources``   - reading and writing the raw store, landed responses and ID lists
* ``functions`` - column expressions (JSON validity, deletion flags, instants)
* ``operators`` - DataFrame -> DataFrame building blocks (payload expansion, reply-tree
  flattening, latest snapshots, deletion and window filters, cursor chains, the ledger)
* ``plans``     - whole jobs over a store directory (ready tables, audits, ingest, reports)
* ``streaming`` - incremental jobs over landing directories
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

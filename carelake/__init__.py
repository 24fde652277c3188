"""carelake: a PySpark engine that turns raw clinical feeds into trusted analytical tables.

The package is organised by what a data team touches:

* ``sources``   - reading feeds, change feeds, layer tables and message streams
* ``functions`` - column expressions for parsing and normalising raw text
* ``operators`` - lazy ``DataFrame -> DataFrame`` transforms (cleaning, rollups,
  change apply, patient view, scoring, masking, quality checks, ...)
* ``plans``     - jobs that read and write layer tables (landing, cleaned layer,
  merges, compaction, the whole lakehouse run)
* ``streaming`` - Structured Streaming ingest, stateful aggregates and alert sinks
"""

__version__ = "0.1.0"

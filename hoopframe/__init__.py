"""hoopframe: a PySpark engine that turns landed basketball game pages into
clean, keyed box-score tables and publishes analysis-ready views.

Subpackages:

* ``functions``  column expressions (cleaning, JSON leaves, seasons, SQL literals)
* ``sources``    table reads, page parsing and the CSV / SQL / layout sinks
* ``operators``  flattening, merges, views, data-quality checks and analytics
* ``plans``      whole jobs: nightly refresh, backfill, publish and dump
* ``streaming``  Structured Streaming jobs over landed pages
"""

__version__ = "0.1.0"

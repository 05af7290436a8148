"""transitstar: a Spark library that turns raw bus-operations files into a star schema.

Subpackages:

- ``functions``: column expressions (lenient parsing, keys, labels, text rules).
- ``operators``: DataFrame operators (ingest parsing, conform, merge, lookup, quality, calendar).
- ``sources``: landed tables, catalog tables of the lake, snapshot runs.
- ``plans``: the bronze → silver → gold build and the reports over it.
- ``streaming``: continuous ingest and running counts with Structured Streaming.
"""

__version__ = "0.1.0"

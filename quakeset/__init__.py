"""quakeset: a Spark-native engine that harmonizes strong-motion archives.

It reads provider catalogs and raw accelerometer files, groups the component
files of each recording, joins them to event and site metadata, conforms every
record to one 48-field contract, sets aside records that fail quality checks,
and writes Parquet tables plus reports over the harmonized archive.

Subpackages:

* ``sources``   - file tables, zip expansion, waveform decoders, table writers
* ``functions`` - column-expression helpers (missing values, casts, times)
* ``operators`` - DataFrame operators (assemble, join, check, quarantine, ids)
* ``plans``     - end-to-end jobs per source and the archive reports
* ``streaming`` - Structured Streaming ingestion of arriving files
"""

__version__ = "0.1.0"

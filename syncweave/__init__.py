"""syncweave: incremental contact-to-directory synchronisation and Atom feed analytics on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``    -- typed readers for the contact tables and for landed Atom feed pages
* ``functions``  -- column expressions (presence rules, labels, times, URL parts)
* ``operators``  -- capture, queue replay, directory mapping, state folding, reports,
                    and the landed-feed table operators (media, calendar, sheets, accounts)
* ``plans``      -- end-to-end jobs: a scheduled sync run, a backfill, a queue drain
* ``streaming``  -- Structured Streaming versions of capture, replay, ingest and status
"""

__version__ = "0.1.0"

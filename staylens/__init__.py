"""staylens: Spark batch and streaming analytics for hotel stays and daily hotel weather.

Stays are keyed date intervals (hotel, check-in, check-out); weather is a
keyed daily series (hotel, day, temperature).  The package turns both into
report marts: monthly temperature extremes, month-by-month visit rankings and
the mean temperature and trend of long stays, plus data-quality, incremental
and streaming variants of the same jobs.

Sub-packages:

* ``functions``: column expressions (dates, months, keys, rounding);
* ``sources``: readers, sinks and catalog tables;
* ``operators``: DataFrame-to-DataFrame building blocks;
* ``plans``: the named jobs, each taking a session and a data folder;
* ``streaming``: Structured Streaming versions of ingest and the reports.
"""

__version__ = "0.1.0"

"""The jobs and reports, each a function of a Spark session and the tables folder.

``sessions`` session summaries and reports, ``records`` per-edit records and
messages, ``feed`` feed-line jobs, ``merges`` backfill summaries, ``topics``
topic read-back, ``watermarks`` lateness, ``reports`` channel and user
reports, ``jobs`` batch runs of the monitor, ``streams`` the live jobs over
replayed tables, ``classifier`` bot scoring.  ``sql`` holds reference SQL.
"""

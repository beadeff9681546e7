"""postlytics: social-post analytics on Spark.

Batch and streaming jobs over archived and live posts: lexicon sentiment scoring,
per-minute and smoothed sentiment series, hashtag tracking and trends, author
activity, feed health, archiving, export and retention. Every job is a plan of
built-in DataFrame / SQL operations; the package holds no Python UDFs.

Time convention: post instants are TIMESTAMP values; local wall-clock columns are
TIMESTAMP_NTZ derived from them with a ``tz`` argument (default ``Asia/Karachi``),
without reading the session time zone. Labels are formatted through the session zone,
so a UTC session (recommended) formats every wall clock exactly.
"""

DEFAULT_TZ = "Asia/Karachi"

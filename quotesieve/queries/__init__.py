"""Predefined queries: functions that take a Spark session and an input directory and return a DataFrame.

Dates and other parameters are keyword arguments. A query that needs to write uses a new directory under
``spark.checkpoint.dir`` and never modifies its input. To keep the output, call the job in ``plans`` or
``streaming`` with your own output directory.
"""

from datetime import UTC, date, datetime

# Default dates for the queries.
REPLAY_START = date(2024, 6, 10)
SCREEN_DAY = date(2024, 8, 30)
UPDATE_DAY = date(2024, 9, 13)
LOAD_DAY = date(2024, 10, 3)
FETCH_TIME = datetime(2024, 9, 13, 18, tzinfo=UTC)

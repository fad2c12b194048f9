"""Default run parameters of the scheduled jobs.

The logical date labels mart snapshots, the clock stamps loads and ledger rows,
and the as-of day picks a historical view of the dimensions.  They are fixed,
not read from the wall clock, so that a rerun reproduces its output exactly;
pass other values to the jobs to run another period.
"""

import datetime as dt

# Logical date of the mart snapshots (the last day of the reporting month).
RUN_DATE = dt.date(2026, 1, 31)
# The clock of a load run: loaded_at of new facts and processed_at of ledger rows.
RUN_CLOCK = dt.datetime(2026, 2, 1, 0, 0, 0)
# Day at which the dimension history views are taken.
AS_OF_DAY = dt.date(2025, 7, 1)
# The clock of an earlier load run, which sees only what had arrived by then.
FIRST_RUN_CLOCK = dt.datetime(2026, 1, 16, 0, 0, 0)

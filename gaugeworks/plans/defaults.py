"""Default parameters of the packaged jobs.

Operators take every clock as an argument; the jobs over a table folder use
these values so that a run is reproducible.
"""

from datetime import date, datetime

# The load and query time used by jobs that need a "now": midday of the last full
# day of the stored readings, so that trailing windows also see readings
# stored after it.
AS_OF = datetime(2025, 12, 30, 12, 0, 0)
AS_OF_TEXT = "2025-12-30 12:00:00"
AS_OF_DATE = date(2025, 12, 30)

# Time written into created_at / updated_at of derived tables by the jobs.
RUN_TS_TEXT = "2026-01-01 00:00:00"

# The device followed by the single-device reports (the busiest sensor).
FOCUS_DEVICE = "SN-00-000000"

"""Default parameters of the scheduled jobs.

Every dated job takes its reporting date as an argument; these are the values the scheduled
runs use when none is given: the close of the ledger history of the practice's data.
"""

import datetime as dt

REPORT_DATE = dt.date(2026, 12, 24)
REPORT_YEAR = 2026
CYCLE_DAYS = 30  # days between instalments
GRACE_DAYS = 20  # days after a due date before an instalment counts as overdue

"""Default parameters of the jobs.

Every job takes these as keyword arguments; the defaults describe the
reporting day of the data set the jobs are usually run on.
"""

from __future__ import annotations

import datetime as dt

# Reporting day: the last complete day of data.
AS_OF = dt.date(2026, 8, 31)

# Moment the review report is produced: the end of the reporting day.
REVIEW_REPORT_TIME = dt.datetime(2026, 9, 1, 0, 0, 0)

# Sales blocks that the low-stock report covers.
LOW_STOCK_BLOCKS = ("Блок А", "Блок Б", "Блок В", "Блок Г")

# Days of sales the velocity sums over (as_of - 3 ... as_of, four dates) and
# the fixed divisor it uses.
VELOCITY_LOOKBACK_DAYS = 3
VELOCITY_DIVISOR = 3

# Cover (days of stock) under which a product is reported.
LOW_STOCK_THRESHOLD = 7

# TikTok reload window: a run restates its day and the six before it.
TIKTOK_WINDOW_DAYS = 7

# Fraud flags stay in the store for this many days after the install.
FRAUD_RETENTION_DAYS = 10

# Negative reviews: lookback and highest rating that counts as negative.
REVIEW_WINDOW_HOURS = 2
NEGATIVE_MAX_RATING = 3

"""Default dates for the registered queries.

Jobs never read their date from the system clock, so any past report can be reproduced.
"""

from datetime import date

REPORT_DATE = date(2024, 6, 4)
DELIVERY_DATE = date(2024, 6, 11)

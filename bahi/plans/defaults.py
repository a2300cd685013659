"""Default job parameters: the 2024-25 financial-year close of the books.

Every job takes these as keyword arguments, so a caller can run any period.
"""

REPORT_START = "2024-04-01"  # reporting period of the statements and registers
REPORT_END = "2025-03-31"
BALANCE_AS_OF = "2025-03-31"  # balance-sheet date
RUN_DATE = "2025-06-15"  # the "today" of dashboards, forms and filing generation
TAX_MONTH = "2025-03"  # month of the GST returns
TAX_START = "2025-03-01"  # period of the tax position
TAX_END = "2025-03-31"
FY_START = "2024-04-01"  # financial year of the tax analytics
CALENDAR_YEAR = 2024  # year of the tax calendar
FILINGS_AS_OF = "2025-09-01"  # date pending and overdue filings are measured from
BUSINESS_NAME = "Example Traders"
TOP_K = 10
LATEST_K = 5
PAGE, PAGE_SIZE = 2, 10
SEARCH_TEXT, SEARCH_CATEGORY, SEARCH_WINDOW = "bill", "Utilities", "this-year"
FILING_TYPE, PERIOD_TYPE = "GST", "Monthly"
COMPARED_PERIODS = ("today", "week", "month", "quarter", "year", "last_month", "2024-04-01_2025-03-31")

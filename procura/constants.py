"""Fixed values the jobs share."""

import datetime as _dt

# Analysis date of the forecasts and the end of every calendar.
AS_OF = _dt.date(2023, 1, 1)

# First day of purchase history (start of the day calendar).
HISTORY_START = _dt.date(2018, 1, 9)

# Default for blank or missing text ("unknown").
UNKNOWN = "Неизвестно"

# Ledger metric names: quantity and amount.
METRIC_QUANTITY = "Кол."
METRIC_AMOUNT = "Сумма"

# Purchase regularity classes: irregular, no longer regular, regular.
IRREGULAR = "Нерегулярная закупка"
NO_LONGER_REGULAR = "Закупка больше не регулярна"
REGULAR = "Закупка регулярна"

# Text for products that stopped being regular: prefix, separator, suffix
# (wording and spelling kept exactly).
REGULAR_PERIOD_PREFIX = "Закупка была регулярна с "
REGULAR_PERIOD_SEPARATOR = " по "
REGULAR_PERIOD_SUFFIX = ", но потом пересатала проводиться"

# Stock regularity labels: regular goods, irregular goods.
STOCK_REGULAR = "Регулярные товары"
STOCK_IRREGULAR = "Нерегулярные товары"

# Forecast horizons in months and the period-end labels the reports use
# (the year horizon is labelled 2023-09-30).
HORIZON_MONTHS = {"month": 1, "quarter": 3, "year": 12}
FINANCIAL_PERIOD_END = {
    "month": _dt.date(2023, 2, 1),
    "quarter": _dt.date(2023, 3, 31),
    "year": _dt.date(2023, 9, 30),
}

# Recency weight exponent: the i-th oldest observation weighs i ** 5.
RECENCY_POWER = 5

# BM25 parameters of the search documents.
BM25_K1 = 1.2
BM25_B = 0.75

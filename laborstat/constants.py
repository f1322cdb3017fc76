"""Domain constants used as default parameters of the analyses.

They are plain data: every analysis takes them as arguments, so a caller can
pass other years, cities or thresholds.
"""

from __future__ import annotations

from decimal import Decimal

# Occupation group codes: the first two characters of grupo_ocupacion.
OCCUPATION_CODES: tuple[str, ...] = ("01", "02", "03", "04", "05", "06", "07", "08", "09", "10")

# Survey years studied.
YEARS: tuple[int, ...] = (2015, 2016, 2017, 2018, 2019)

# Monthly cost of the basic family basket by year.
BASKET_BY_YEAR: dict[int, Decimal] = {
    2015: Decimal("553.21"),
    2016: Decimal("675.93"),
    2017: Decimal("709.30"),
    2018: Decimal("628.27"),
    2019: Decimal("716.14"),
}

# 2019 basket in the three costliest cities, by canton code:
# Loja 1101, Guayaquil 901, Cuenca 101.
CITY_BASKET_2019: dict[int, Decimal] = {
    1101: Decimal("747.77"),
    901: Decimal("730.24"),
    101: Decimal("736.44"),
}

# Monthly minimum wage by year.
MINIMUM_WAGE_BY_YEAR: dict[int, Decimal] = {
    2015: Decimal("354"),
    2016: Decimal("366"),
    2017: Decimal("375"),
    2018: Decimal("386"),
    2019: Decimal("394"),
}

# The earlier, rounded 2019 wage threshold.
WAGE_THRESHOLD_2019 = Decimal("400")

# Provinces studied for the 2016 earthquake: Esmeraldas, Pichincha, Manabi,
# Imbabura, Carchi.
EARTHQUAKE_PROVINCES: tuple[int, ...] = (8, 17, 13, 10, 4)

# Cantons of the three largest cities: Cuenca, Guayaquil, Loja.
CITY_CANTONS: tuple[int, ...] = (101, 901, 1101)

# Six geographic scopes: three provinces and their capital cantons, as
# (scope name, province code, canton code or None).
GEO_SCOPES: tuple[tuple[str, int, int | None], ...] = (
    ("province_11", 11, None),
    ("province_1", 1, None),
    ("province_9", 9, None),
    ("canton_1101", 11, 1101),
    ("canton_101", 1, 101),
    ("canton_901", 9, 901),
)

# Ages looked at one by one; the age from which a person counts as senior.
KEY_AGES: tuple[int, ...] = (25, 30, 35)
SENIOR_AGE = 65

# Histogram ranges: (low, high, number of bins).
INCOME_HISTOGRAM = (0, 146030, 5)
AGE_HISTOGRAM = (15, 99, 6)

# Outlier multiplier: values beyond mean +- K standard deviations are outliers.
OUTLIER_K = 3

# Spot-check cut-offs of the age and survey-weight distributions.
AGE_CUTOFFS: tuple[int, ...] = (84, 87)
WEIGHT_EQUAL_CHECK = 4401.96321641217
WEIGHT_OVER_CHECK = 969.870099662421

# Income code for "not reported".
INCOME_NOT_REPORTED = 999999

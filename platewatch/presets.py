"""Default thresholds, priors and keyword lists for the inspection programme."""

from typing import NamedTuple

SEED = 42
FIRST_TEST_YEAR = 2024

# Criteria for labelling a record as failed. Scores are penalty points, so higher is worse.
FAILING_SCORE = 14
FAILING_GRADES = ("C", "Z", "P")
CRITICAL_FLAG = "CRITICAL"

# Maximum score (inclusive) for each grade; higher scores get the lowest grade.
GRADE_LIMITS = {"A": 13, "B": 27}
LOWEST_GRADE = "C"

OVERDUE_DAYS = 365
VALID_ID_RANGE = (10_000_000, 99_999_999)

# Placeholder strings that represent null values in exports.
TEXT_NULL_TOKENS = ("NAN", "NONE", "")
ZIPCODE_NULL_TOKENS = ("NAN", "NONE", "nan")

# Data quality requirements that a cleaned table must meet before modelling.
REQUIRED_COLUMNS = ("camis", "inspection_date", "boro", "cuisine_description")
MIN_ROWS = 1000
MIN_DATE_SPAN_DAYS = 365
MAX_MISSING_SCORE_FRACTION = 0.5

BOROUGHS = ("MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND")

# Latitude and longitude of each borough's centre.
BOROUGH_CENTRES = {
    "MANHATTAN": (40.7831, -73.9712),
    "BROOKLYN": (40.6782, -73.9442),
    "QUEENS": (40.7282, -73.7949),
    "BRONX": (40.8448, -73.8648),
    "STATEN ISLAND": (40.5795, -74.1502),
}

# Prior failure rates: city-wide, by borough, by month (January first) and by cuisine.
DEFAULT_PRIOR = 0.575
BOROUGH_PRIORS = {
    "STATEN ISLAND": 0.606,
    "QUEENS": 0.604,
    "BRONX": 0.602,
    "BROOKLYN": 0.590,
    "MANHATTAN": 0.537,
}
MONTH_PRIORS = (
    0.613,
    0.576,
    0.561,
    0.534,
    0.537,
    0.625,
    0.633,
    0.573,
    0.561,
    0.563,
    0.597,
    0.547,
)
CUISINE_PRIORS = {
    "THAI": 0.774,
    "INDIAN": 0.769,
    "ASIAN/ASIAN FUSION": 0.716,
    "MIDDLE EASTERN": 0.696,
    "CHINESE": 0.685,
    "CARIBBEAN": 0.665,
    "MEXICAN": 0.651,
    "SPANISH": 0.637,
    "LATIN AMERICAN": 0.620,
    "JAPANESE": 0.614,
    "KOREAN": 0.613,
    "BAGELS/PRETZELS": 0.613,
    "JEWISH/KOSHER": 0.600,
    "BAKERY PRODUCTS/DESSERTS": 0.591,
    "JUICE, SMOOTHIES, FRUIT SALADS": 0.581,
    "PIZZA": 0.546,
    "AMERICAN": 0.513,
    "MEDITERRANEAN": 0.509,
    "COFFEE/TEA": 0.496,
    "FROZEN DESSERTS": 0.475,
    "SANDWICHES": 0.338,
    "TEX-MEX": 0.322,
    "HAMBURGERS": 0.309,
    "DONUTS": 0.260,
}
HIGH_RISK_CUISINES = (
    "THAI",
    "INDIAN",
    "ASIAN/ASIAN FUSION",
    "MIDDLE EASTERN",
    "CHINESE",
)
LOW_RISK_CUISINES = ("DONUTS", "HAMBURGERS", "TEX-MEX", "SANDWICHES")

# Keywords for each cuisine category. Order matters: the first matching category is used.
CUISINE_CATEGORIES = {
    "AMERICAN": ("AMERICAN", "HAMBURGERS", "SANDWICHES", "HOTDOGS", "CHICKEN"),
    "ASIAN": ("CHINESE", "JAPANESE", "KOREAN", "THAI", "VIETNAMESE", "ASIAN"),
    "LATIN": ("MEXICAN", "LATIN AMERICAN", "SPANISH", "CARIBBEAN", "CUBAN", "PERUVIAN"),
    "EUROPEAN": ("ITALIAN", "FRENCH", "GERMAN", "GREEK", "POLISH", "RUSSIAN"),
    "BAKERY_CAFE": (
        "BAKERY",
        "COFFEE/TEA",
        "DONUTS",
        "BAGELS",
        "ICE CREAM",
        "FROZEN DESSERTS",
    ),
    "PIZZA": ("PIZZA",),
    "INDIAN": ("INDIAN", "BANGLADESHI", "PAKISTANI"),
    "MIDDLE_EASTERN": ("MIDDLE EASTERN", "TURKISH", "EGYPTIAN", "MOROCCAN"),
}
OTHER_CUISINE = "OTHER"

# Minimum row count required to use a category's observed failure rate.
MIN_CATEGORY_ROWS = {
    "zipcode": 20,
    "nta": 20,
    "community_board": 20,
    "cuisine_description": 50,
}

# Months (January is 1) and weekdays (Monday is 0) that set each calendar flag.
SEASON_FLAGS = {
    "is_summer": (6, 7, 8),
    "is_peak_summer": (6, 7),
    "is_winter": (12, 1, 2),
    "is_january": (1,),
    "is_spring": (4, 5),
}
WEEKDAY_FLAGS = {"is_weekend": (5, 6), "is_monday": (0,), "is_friday": (4,)}

# Start and end years that the normalized year feature maps to 0 and 1.
TREND_YEARS = (2022, 2025)

# Keywords in the free-text inspection type that set each flag.
INSPECTION_TYPE_FLAGS = {
    "is_initial_inspection": ("INITIAL", "CYCLE"),
    "is_reinspection": ("RE-INSPECTION", "REINSPECTION"),
    "is_complaint_inspection": ("COMPLAINT",),
}

# High-risk violation codes, by category.
HIGH_RISK_CODES = {
    "pest": ("04L", "04M", "04N", "08A"),
    "temperature": ("02B", "02G"),
    "contamination": ("04A", "04H"),
}


class RiskLevel(NamedTuple):
    name: str
    floor: float
    colour: str
    icon: str
    advice: str


# Risk levels and map colours in descending order. The last entry is also the fallback for nulls.
RISK_LEVELS = (
    RiskLevel("HIGH", 0.7, "#ff4444", "🔴", "Immediate attention recommended"),
    RiskLevel("MEDIUM", 0.4, "#ffaa00", "🟡", "Monitor closely"),
    RiskLevel("LOW", 0.0, "#00C851", "🟢", "Normal risk profile"),
)
MAP_COLOURS = {"red": 0.5, "orange": 0.3, "green": 0.0}

# Fallback failure rate for risk cards and map markers when a table has no history features.
ASSUMED_FAIL_RATE = 0.35

# A model predicts failure above this probability.
DECISION_THRESHOLD = 0.5

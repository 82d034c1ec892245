"""Domain constants: series keys, forecast scope and business thresholds."""

SERIES_KEY = ("segment_id", "geo", "naics_code")
SERIES_MONTH_KEY = ("segment_id", "ref_date", "geo", "naics_code")

# Label for the report row that aggregates all groups.
ALL = "all"

# Forecast categories by industry (NAICS) code, in model encoding order.
CATEGORY_NAMES = {
    "445": "Food and Beverage",
    "455": "General Merchandise",
    "456": "Health and Personal Care",
    "457": "Gasoline Stations",
    "458": "Clothing and Accessories",
}
CATEGORIES = tuple(CATEGORY_NAMES)

# Maps legacy NAICS codes to their replacements.
LEGACY_CODES = {"446": "456", "447": "457", "448": "458", "452": "455"}

NATIONAL_GEO = "Canada"

# Forecast provinces, in model encoding order.
PROVINCES = (
    "Ontario",
    "Quebec",
    "British Columbia",
    "Alberta",
    "Manitoba",
    "Saskatchewan",
)

# All provinces and territories.
KNOWN_GEOGRAPHIES = (
    *PROVINCES,
    "Newfoundland and Labrador",
    "New Brunswick",
    "Nova Scotia",
    "Prince Edward Island",
    "Northwest Territories",
    "Nunavut",
    "Yukon",
)

# Quality flags on published values: A-E are grades, "x" is suppressed, "F" is unreliable and ".." is not available.
USABLE_STATUSES = ("A", "B", "C", "D", "E")
SUPPRESSED_STATUS = "x"
UNUSABLE_STATUSES = (SUPPRESSED_STATUS, "F", "..")

# IDs of the Statistics Canada source tables.
RETAIL_TABLE_ID = "20100056"
ONLINE_RETAIL_TABLE_ID = "20100057"
CPI_TABLE_ID = "18100004"
FUEL_TABLE_ID = "18100001"

# Maps each search keyword to the category for which it is a demand indicator.
TREND_KEYWORDS = {
    "grocery_delivery": "445",
    "food_prices_canada": "445",
    "walmart_canada": "455",
    "costco_canada": "455",
    "pharmacy_canada": "456",
    "shoppers_drug_mart": "456",
    "gas_prices_canada": "457",
    "fuel_prices": "457",
    "clothing_sale_canada": "458",
    "fashion_canada": "458",
}

# Names and sources of the external signals.
CPI_SIGNAL = "cpi"
CPI_SOURCE = f"statcan_{CPI_TABLE_ID}"
FUEL_SIGNAL = "gas_price_cents_per_litre"
FUEL_SOURCE = f"statcan_{FUEL_TABLE_ID}"
TREND_PREFIX = "trends_"
TREND_SOURCE = "google_trends"
SIGNALS = (
    CPI_SIGNAL,
    FUEL_SIGNAL,
    *(TREND_PREFIX + keyword for keyword in sorted(TREND_KEYWORDS)),
)

LAGGED_SIGNALS = tuple(f"{signal}_lag1" for signal in SIGNALS)
LAGGED_TRENDS = tuple(name for name in LAGGED_SIGNALS if name.startswith(TREND_PREFIX))
LAGGED_PRICES = tuple(name for name in LAGGED_SIGNALS if name not in LAGGED_TRENDS)

# Maps model features to their planner-facing labels.
FEATURE_LABELS = {
    "lag_1m": "prior month momentum",
    "lag_2m": "two-month trend",
    "lag_3m": "three-month trend",
    "lag_6m": "six-month trend",
    "lag_12m": "year-over-year seasonality",
    "rolling_3m_avg": "three-month rolling average",
    "rolling_6m_avg": "six-month rolling average",
    "month": "calendar seasonality",
    "naics_encoded": "category identity",
    "geo_encoded": "provincial identity",
}
FEATURES = tuple(FEATURE_LABELS)

# Maps each naive baseline's run name to the feature used as its prediction.
BASELINES = {
    "baseline_last_month": "lag_1m",
    "baseline_same_month_last_year": "lag_12m",
    "baseline_rolling_3m": "rolling_3m_avg",
}

HOLDOUT_MONTHS = 12

# Accepted holdout MAPE, as a fraction. Also the fallback for categories with no measured MAPE.
DEFAULT_MAPE = 0.0468

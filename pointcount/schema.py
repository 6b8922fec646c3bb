"""Column lists and fixed vocabularies of the survey data model."""

from __future__ import annotations

# The 32 aligned survey columns, in their fixed order: 29 sheet columns (with the
# habitat-specific taxon code renamed to TaxonCode) plus the two ingestion tags.
ALIGNED_COLUMNS = [
    "Admin_Unit_Code", "Sub_Unit_Code", "Site_Name", "Plot_Name", "Location_Type",
    "Year", "Date", "Start_Time", "End_Time", "Observer", "Visit", "Interval_Length",
    "ID_Method", "Distance", "Flyover_Observed", "Sex", "Common_Name",
    "Scientific_Name", "AcceptedTSN", "TaxonCode", "AOU_Code", "PIF_Watchlist_Status",
    "Regional_Stewardship_Status", "Temperature", "Humidity", "Sky", "Wind",
    "Disturbance", "Previously_Obs", "Initial_Three_Min_Cnt", "Habitat_Source",
    "Source_Sheet",
]

# Column renames applied when aligning a habitat's sheet columns.
HABITAT_RENAMES = {"NPSTaxonCode": "TaxonCode"}

# The 11 columns derived by cleaning, appended after the aligned columns.
DERIVED_COLUMNS = [
    "Month", "Month_Name", "Season", "Start_Hour", "Sky_Clean", "Distance_Clean",
    "Distance_Rank", "Wind_Category", "Disturbance_Level", "Interval_Mid_Min", "At_Risk",
]

# The 43 columns of the clean detection table.
CLEAN_COLUMNS = ALIGNED_COLUMNS + DERIVED_COLUMNS

# Spark SQL types of the clean table (columns not listed are strings).
CLEAN_TYPES = {
    "Year": "int", "Date": "date", "Visit": "int", "Flyover_Observed": "boolean",
    "AcceptedTSN": "bigint", "TaxonCode": "bigint", "PIF_Watchlist_Status": "boolean",
    "Regional_Stewardship_Status": "boolean", "Temperature": "double",
    "Humidity": "double", "Previously_Obs": "boolean",
    "Initial_Three_Min_Cnt": "boolean", "Month": "int", "Start_Hour": "int",
    "Distance_Rank": "int", "Interval_Mid_Min": "double", "At_Risk": "boolean",
}


def clean_type(column: str) -> str:
    return CLEAN_TYPES.get(column, "string")


# The five text flags turned into three-valued booleans.
FLAG_COLUMNS = [
    "Flyover_Observed", "PIF_Watchlist_Status", "Regional_Stewardship_Status",
    "Previously_Obs", "Initial_Three_Min_Cnt",
]

# Flag spellings (compared lower-cased after trimming).
TRUE_SPELLINGS = ["true", "1", "1.0"]
FALSE_SPELLINGS = ["false", "0", "0.0"]

# Sky condition labels and their standard class; anything else is "Other".
SKY_CLASSES = {
    "Clear or Few Clouds": "Clear",
    "Partly Cloudy": "Partly Cloudy",
    "Cloudy/Overcast": "Overcast",
    "Mist/Drizzle": "Mist/Drizzle",
    "Fog": "Fog",
    "Rain": "Rain",
}

# Distance bands and their rank, nearest first.
DISTANCE_RANKS = {"<= 50 Meters": 1, "50 - 100 Meters": 2, "> 100 Meters": 3}

# Count interval labels and their midpoint in minutes.
INTERVAL_MIDPOINTS = {
    "0-2.5 min": 1.25, "2.5 - 5 min": 3.75, "5 - 7.5 min": 6.25, "7.5 - 10 min": 8.75,
}

# Wind classes by first matching phrase of the lower-cased note; no match is "Strong".
WIND_RULES = [
    (["calm"], "Calm"),
    (["1-3"], "Light Air"),
    (["4-7"], "Light Breeze"),
    (["8-12"], "Gentle Breeze"),
]
WIND_DEFAULT = "Strong"
WIND_ORDER = ["Calm", "Light Air", "Light Breeze", "Gentle Breeze", "Strong", "Unknown"]

# Disturbance levels by first matching phrase; no match is "Other". "None" is a label.
DISTURBANCE_RULES = [
    (["no effect"], "None"),
    (["slight"], "Slight"),
    (["moderate"], "Moderate"),
    (["major", "high"], "High"),
]
DISTURBANCE_DEFAULT = "Other"
DISTURBANCE_ORDER = ["None", "Slight", "Moderate", "High", "Other", "Unknown"]

UNKNOWN = "Unknown"

# Meteorological seasons by calendar month, in Spring-to-Winter order.
SEASON_MONTHS = {
    "Spring": [3, 4, 5],
    "Summer": [6, 7, 8],
    "Autumn": [9, 10, 11],
    "Winter": [12, 1, 2],
}
SEASON_ORDER = ["Spring", "Summer", "Autumn", "Winter"]

# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Default sex label for detections with no sex recorded.
SEX_DEFAULT = "Undetermined"
SEX_LABELS = ["Male", "Female", "Undetermined"]

# Key of one survey detection, used by key-based de-duplication.
DETECTION_KEY = [
    "Admin_Unit_Code", "Plot_Name", "Date", "Start_Time", "Observer", "Common_Name",
    "Distance", "Sex",
]

# Calendar dimension range of the warehouse.
CALENDAR_START = "2015-01-01"
CALENDAR_END = "2030-12-31"

"""Column roles of the on-time flight tables.

These lists are the flight preset: every operator takes its columns as
arguments, and the jobs in ``tarmac.plans`` pass these.
"""

# The 29 flight columns, in the order of the standard delivery header.
FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Where each row came from: delivery file, line inside it, landing time.
LINEAGE_COLUMNS = ["src_file", "line_no", "loaded_at"]

# Row identity used by every per-row output.
ROW_KEY = ["src_file", "line_no"]

# Facts known only after take-off: they would leak the label.
POST_TAKEOFF_COLUMNS = [
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

# Columns judged of no use for the delay model.
NOT_USEFUL_COLUMNS = ["UniqueCarrier", "TailNum", "Cancelled", "CancellationCode", "CRSDepTime"]

EXCLUDED_COLUMNS = POST_TAKEOFF_COLUMNS + NOT_USEFUL_COLUMNS

# Columns removed before profiling: the post-take-off facts and the constant-ish Year.
LEAKAGE_COLUMNS = POST_TAKEOFF_COLUMNS + ["Year"]

LABEL = "ArrDelay"

# Kept numeric columns, in table order (label included).
KEPT_NUMERIC = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSArrTime", "FlightNum",
    "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "TaxiOut",
]

# Kept categorical columns.
KEPT_CATEGORICAL = ["Origin", "Dest"]

# Numeric features that are imputed (the label never is).
IMPUTED_NUMERIC = [c for c in KEPT_NUMERIC if c != LABEL]

# The 13 model features in vector order.
FEATURES = IMPUTED_NUMERIC + ["Origin_cat", "Dest_cat"]

# Columns typed as integers in the current delivery layout.
INTEGER_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "CRSDepTime", "CRSArrTime", "FlightNum",
    "Distance", "Cancelled", "Diverted",
]

# Minutes of arrival delay by cause: absent from the older layout.
CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

# Text columns that should hold integers (validation rule 'not_integer').
INTEGER_TEXT_COLUMNS = [
    "DepTime", "ArrTime", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay",
    "DepDelay", "TaxiIn", "TaxiOut",
] + CAUSE_COLUMNS

# What identifies one flight across deliveries.
FLIGHT_IDENTITY = [
    "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime",
]

# Airport frequency tiers: ranks below 10 are busy, below 20 middling, the rest quiet.
TIER_SPLITS = [float("-inf"), 10.0, 20.0, float("inf")]

# Share of nulls above which a column is dropped as sparse (strictly more than 70%).
SPARSE_NUMERATOR, SPARSE_DENOMINATOR = 7, 10

SEED = 7
TRAIN_PERCENT = 70

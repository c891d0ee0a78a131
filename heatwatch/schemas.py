"""Declared schemas for every table and payload the jobs read or write."""

from pyspark.sql import types as T

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("lon", T.DoubleType(), False),
    T.StructField("country", T.StringType(), False),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("scheduled_for", T.TimestampNTZType(), False),
    T.StructField("started_at", T.TimestampNTZType(), False),
    T.StructField("trigger", T.StringType(), False),
])

# One landed HTTP result. fetched_at is UTC wall-clock time, landed_at an instant.
RESPONSES = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("location_id", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), False),
])

# The JSON carried in a response body. Numbers are read as doubles so that a
# fractional humidity such as 70.9 keeps its written value.
PAYLOAD = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
    ])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
    ]))),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.DoubleType()),
        T.StructField("deg", T.DoubleType()),
    ])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.DoubleType())])),
    T.StructField("visibility", T.DoubleType()),
    T.StructField("message", T.StringType()),
])

_RAW_FIELDS = [
    ("city", T.StringType()), ("province", T.StringType()), ("country", T.StringType()),
    ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ("temperature", T.DoubleType()), ("feels_like", T.DoubleType()),
    ("temp_min", T.DoubleType()), ("temp_max", T.DoubleType()),
    ("humidity", T.DoubleType()), ("pressure", T.DoubleType()),
    ("weather", T.StringType()), ("weather_main", T.StringType()),
    ("wind_speed", T.DoubleType()), ("wind_deg", T.DoubleType()),
    ("cloudiness", T.DoubleType()), ("visibility", T.DoubleType()),
]

# Staged readings as landed in the readings table (timestamp is ISO text).
READINGS = T.StructType(
    [T.StructField("obs_seq", T.LongType(), False), T.StructField("run_id", T.LongType(), False)]
    + [T.StructField(n, t) for n, t in _RAW_FIELDS]
    + [T.StructField("timestamp", T.StringType())])

# Staged readings written by the flatten step (timestamp already typed).
STAGED = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("location_id", T.LongType())]
    + [T.StructField(n, t) for n, t in _RAW_FIELDS]
    + [T.StructField("timestamp", T.TimestampNTZType())])

STAGED_COLUMNS = [f.name for f in STAGED.fields]

# The 19 cleaned columns of the full profile, in history order.
FULL_COLUMNS = [
    "city", "province", "country", "latitude", "longitude", "temperature",
    "feels_like", "temp_min", "temp_max", "humidity", "pressure", "weather",
    "weather_main", "wind_speed", "wind_deg", "cloudiness", "visibility",
    "heat_level", "timestamp",
]

HISTORY = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("city", T.StringType()), T.StructField("province", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("feels_like", T.DoubleType()),
    T.StructField("temp_min", T.DoubleType()), T.StructField("temp_max", T.DoubleType()),
    T.StructField("humidity", T.IntegerType()), T.StructField("pressure", T.IntegerType()),
    T.StructField("weather", T.StringType()), T.StructField("weather_main", T.StringType()),
    T.StructField("wind_speed", T.DoubleType()), T.StructField("wind_deg", T.IntegerType()),
    T.StructField("cloudiness", T.IntegerType()), T.StructField("visibility", T.IntegerType()),
    T.StructField("heat_level", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampType(), False),
])

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# The 10 columns of the compact profile, in snapshot order.
SNAPSHOT = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("province", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("humidity", T.IntegerType()),
    T.StructField("weather", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("heat_level", T.StringType()),
])

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

WATCHLISTS = T.StructType([
    T.StructField("watchlist_id", T.LongType(), False),
    T.StructField("label", T.StringType()),
    T.StructField("provinces", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType(), False),
])

TABLES = {
    "locations": LOCATIONS, "runs": RUNS, "responses": RESPONSES,
    "readings": READINGS, "history": HISTORY, "watchlists": WATCHLISTS,
}

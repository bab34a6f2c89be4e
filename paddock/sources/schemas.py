"""Fixed schemas of the landed tables and of the tables the jobs store.

Inputs are read with these schemas rather than inferred, so that a file with
a drifted column fails at the reader instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

LAPS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("session", T.StringType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("lap_number", T.IntegerType()),
    T.StructField("lap_time_ms", T.LongType()),
    T.StructField("sector1_ms", T.LongType()),
    T.StructField("sector2_ms", T.LongType()),
    T.StructField("sector3_ms", T.LongType()),
    T.StructField("pit_in_ms", T.LongType()),
    T.StructField("pit_out_ms", T.LongType()),
    T.StructField("lap_start_ms", T.LongType()),
    T.StructField("speed_i1_kmh", T.DoubleType()),
    T.StructField("speed_i2_kmh", T.DoubleType()),
    T.StructField("speed_fl_kmh", T.DoubleType()),
    T.StructField("speed_trap_kmh", T.DoubleType()),
    T.StructField("stint", T.IntegerType()),
    T.StructField("compound", T.StringType()),
    T.StructField("tyre_life", T.IntegerType()),
    T.StructField("track_status", T.StringType()),
    T.StructField("is_personal_best", T.BooleanType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("deleted_reason", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SESSION_RESULTS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("session", T.StringType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("driver_abbr", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("grid_position", T.StringType()),
    T.StructField("final_position", T.StringType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

WEATHER = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("session", T.StringType()),
    T.StructField("sample_ms", T.LongType()),
    T.StructField("air_temp", T.DoubleType()),
    T.StructField("track_temp", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("rainfall", T.BooleanType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_direction", T.IntegerType()),
])

CALENDAR = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_date", T.TimestampType()),
    T.StructField("event_format", T.StringType()),
    T.StructField("country", T.StringType()),
])

CIRCUITS = T.StructType([
    T.StructField("event_name", T.StringType()),
    T.StructField("circuit_type", T.IntegerType()),
    T.StructField("overtake_difficulty", T.DoubleType()),
    T.StructField("lap_length_m", T.IntegerType()),
    T.StructField("opened_year", T.IntegerType()),
])

GRIDS = T.StructType([
    T.StructField("grid_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("race_name", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("driver_abbr", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("grid_position", T.StringType()),
    T.StructField("gap_to_pole_s", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

GRID_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("history_years", T.ArrayType(T.IntegerType())),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("lines", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("uploaded_at", T.TimestampType()),
])

# The driver-race fact table: one row per driver per completed race.
ENTRIES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("driver_abbr", T.StringType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("grid_position", T.DoubleType()),
    T.StructField("final_position", T.DoubleType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("is_dnf", T.IntegerType()),
    T.StructField("fastest_lap_s", T.DoubleType()),
    T.StructField("pit_stop_count", T.IntegerType()),
    T.StructField("quali_best_lap_s", T.DoubleType()),
    T.StructField("gap_to_pole_s", T.DoubleType()),
    T.StructField("top3", T.IntegerType()),
    T.StructField("sample_weight", T.DoubleType()),
])

ENTRY_FEED = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + list(ENTRIES.fields)
)

ENTRY_COLUMNS: list[str] = [f.name for f in ENTRIES.fields]

# Tables that jobs save for dashboards, by the name they are stored under.
REPORTS: dict[str, str] = {
    "data_quality": "series_id long, year int, round int, entries long, pit_lane_starts long, untimed_drivers long, lapless_drivers long, "
                    "no_quali boolean, no_quali_time long, unclassified long, repeated_rows long",
    "feature_importance": "member string, feature string, importance double",
    "learning_curve": "fold int, race_number int, ap_score double",
    "predictions": "grid_id long, line_no int, series_id long, year int, round int, driver string, team string, grid_position double, "
                   "podium_probability double, win_probability double, predicted_position int, ci_lower double, ci_upper double",
    "accuracy_log": "series_id long, year int, round int, event_name string, actual_podium array<string>, predicted_podium array<string>, "
                    "hits array<string>, misses array<string>, top5_accuracy double, good boolean, trend double, season_mean double, change double",
}

TABLES: dict[str, T.StructType] = {
    "laps": LAPS,
    "session_results": SESSION_RESULTS,
    "weather": WEATHER,
    "calendar": CALENDAR,
    "circuits": CIRCUITS,
    "grids": GRIDS,
    "grid_uploads": GRID_UPLOADS,
    "entry_feed": ENTRY_FEED,
}

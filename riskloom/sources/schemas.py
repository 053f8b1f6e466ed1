"""Declared schemas of the input and output tables; nothing is inferred."""

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()

SESSION_FIELDS = [
    ("user_id", _S), ("name", _S), ("department", _S), ("role", _S),
    ("date", T.DateType()), ("login_time", _S), ("logout_time", _S),
    ("files_accessed", _S), ("file_sensitivity", _S), ("data_transferred_mb", _D),
    ("usb_connected", T.BooleanType()), ("login_location", _S), ("ip_address", _S),
    ("application_used", _S),
]

SESSION_LOG = T.StructType(
    [T.StructField("session_id", _L)]
    + [T.StructField(n, t) for n, t in SESSION_FIELDS]
    + [T.StructField("is_anomaly", _I), T.StructField("ingested_at", T.TimestampNTZType())]
)

# Live requests carry the 14 session fields as raw text.
INCOMING_SESSIONS = T.StructType(
    [T.StructField("request_id", _L), T.StructField("received_at", T.TimestampNTZType())]
    + [T.StructField(n, _S) for n, _ in SESSION_FIELDS]
)

ALERT_LOG = T.StructType([
    T.StructField("alert_timestamp", T.TimestampNTZType()),
    T.StructField("user_id", _S), T.StructField("name", _S),
    T.StructField("department", _S), T.StructField("role", _S),
    T.StructField("date", T.DateType()), T.StructField("risk_score", _D),
    T.StructField("risk_level", _S), T.StructField("application_used", _S),
    T.StructField("files_accessed", _S), T.StructField("login_hour_dev", _D),
    T.StructField("data_zscore", _D), T.StructField("files_outside_pct", _D),
    T.StructField("session_id", _L),
])

FILE_LISTING = T.StructType([
    T.StructField("file_name", _S), T.StructField("owner_department", _S),
    T.StructField("listing_no", _I), T.StructField("sensitivity", _S),
])

DETECTOR_BUNDLE = T.StructType([
    T.StructField("bundle_id", _I), T.StructField("model_type", _S),
    T.StructField("feature_order", T.ArrayType(_S)),
    T.StructField("scaler_mean", T.ArrayType(_D)),
    T.StructField("scaler_scale", T.ArrayType(_D)),
    T.StructField("calib_lo", _D), T.StructField("calib_hi", _D),
    T.StructField("tree_sample_size", _I), T.StructField("contamination", _D),
    T.StructField("trained_at", T.TimestampNTZType()),
])

AE_LAYERS = T.StructType([
    T.StructField("layer", _I), T.StructField("bundle_id", _I),
    T.StructField("n_in", _I), T.StructField("n_out", _I),
    T.StructField("weights", T.ArrayType(_D)), T.StructField("bias", T.ArrayType(_D)),
    T.StructField("activation", _S),
])

FOREST_NODES = T.StructType([
    T.StructField("node_uid", _L), T.StructField("bundle_id", _I),
    T.StructField("tree_id", _I), T.StructField("node_id", _I),
    T.StructField("depth", _I), T.StructField("feature", _I),
    T.StructField("threshold", _D), T.StructField("left_child", _I),
    T.StructField("right_child", _I), T.StructField("n_samples", _I),
])

DAILY_PROFILE = T.StructType([
    T.StructField("user_id", _S), T.StructField("date", T.DateType()),
    T.StructField("name", _S), T.StructField("department", _S), T.StructField("role", _S),
    T.StructField("is_weekend_access", _I), T.StructField("daily_data_transfer", _D),
    T.StructField("daily_usb_count", _L), T.StructField("total_file_accesses", _L),
    T.StructField("outside_file_accesses", _L), T.StructField("earliest_login_hour", _I),
    T.StructField("locations", T.ArrayType(_S)), T.StructField("is_anomaly", _I),
])

FEATURES = T.StructType([
    T.StructField("user_id", _S), T.StructField("name", _S),
    T.StructField("department", _S), T.StructField("role", _S),
    T.StructField("date", T.DateType()),
    T.StructField("login_hour_deviation", _D), T.StructField("data_transfer_zscore", _D),
    T.StructField("is_weekend_access", _I), T.StructField("files_outside_role_pct", _D),
    T.StructField("usb_freq_7day", _L), T.StructField("distinct_locations_7day", _I),
    T.StructField("is_anomaly", _I),
])

TABLE_SCHEMAS = {
    "session_log": SESSION_LOG,
    "incoming_sessions": INCOMING_SESSIONS,
    "alert_history": ALERT_LOG,
    "file_listing": FILE_LISTING,
    "detector_bundle": DETECTOR_BUNDLE,
    "ae_layers": AE_LAYERS,
    "forest_nodes": FOREST_NODES,
}

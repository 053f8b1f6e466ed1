"""riskloom: behavioural insider-risk analytics on Spark.

Session logs are rolled up to one profile per user and day, turned into six
behavioural features, scored by an autoencoder or isolation-forest detector,
mapped to a 0-100 risk score and tier, and served as alerts and reports, in
batch and in Structured Streaming.
"""

FEATURE_ORDER = (
    "login_hour_deviation",
    "data_transfer_zscore",
    "is_weekend_access",
    "files_outside_role_pct",
    "usb_freq_7day",
    "distinct_locations_7day",
)


def _ship_by_value() -> None:
    """Functions of this package that run on executors are pickled with their code.

    Executors then need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""Display columns of the report and dashboard tables."""

from __future__ import annotations

from pyspark.sql import functions as F

# Display widths: file names over 23 characters keep 21 plus '..'; locations
# are cut to 18 characters and applications to 15.
FILE_LIMIT, FILE_KEEP = 23, 21
LOCATION_WIDTH = 18
APPLICATION_WIDTH = 15
NO_FILE = "No file"


def initials(name) -> F.Column:
    """The first character of each part of a name, as it is written."""
    return F.array_join(F.transform(F.split(name, " "), lambda part: F.substring(part, 1, 1)), "")


def label_caption(is_anomaly) -> F.Column:
    """How pages show a session's label; sessions without one are taken for normal."""
    return F.when(F.col(is_anomaly) == 1, "Anomaly").otherwise("Normal")

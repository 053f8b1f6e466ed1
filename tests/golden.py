"""Small hand-made session logs with known feature values (invented for the tests)."""

import datetime as dt

from riskloom.sources.schemas import SESSION_LOG

# Catalogue: a1 and a2 belong to department A, b1 to department B.
CATALOG = [("a1", "A", 1, "internal"), ("a2", "A", 1, "internal"), ("b1", "B", 1, "confidential")]

USERS = {"U1": "A", "U9": "A", "U2": "B", "U3": "B"}


def _s(i, user, date, login, logout, file, mb, usb, loc, label):
    return (i, user, f"name {user}", USERS[user], "role", dt.date.fromisoformat(date), login, logout,
            file, None, float(mb), usb, loc, "10.0.0.1", "app", label,
            dt.datetime(2026, 8, 1) + dt.timedelta(minutes=i))


HISTORY = [
    _s(1, "U1", "2026-06-01", "09:15:00", "10:30:00", "a1", 10, False, "L1", 0),
    _s(2, "U1", "2026-06-01", "13:00:00", "13:30:00", None, 2, False, "L1", 0),
    _s(3, "U1", "2026-06-02", "09:00:00", "09:45:00", "b1", 30, True, "L2", 1),
    _s(4, "U1", "2026-06-02", "11:00:00", "11:00:00", "zz", 6, False, "L1", 0),
    _s(5, "U1", "2026-06-06", "23:30:00", "01:00:00", "a2", 600, True, "L1", 1),
    _s(6, "U1", "2026-06-09", "00:10:00", "00:40:00", None, 12, False, "L1", None),
    _s(7, "U1", "2026-07-02", "08:00:00", "08:20:00", "a1", 20, False, "L1", 0),
    _s(8, "U2", "2026-06-01", "10:00:00", "10:20:00", "b1", 5, False, "L1", 0),
    _s(9, "U3", "2026-06-01", "01:00:00", "01:20:00", "b1", 4, False, "L3", 0),
    _s(10, "U3", "2026-06-02", "01:00:00", "01:20:00", "b1", 4, False, "L3", 0),
    _s(11, "U3", "2026-06-03", "23:00:00", "23:20:00", "b1", 4, False, "L3", 0),
]

# (user, date, hour deviation rows/calendar, z, weekend, outside, usb rows/cal, locs rows/cal, label)
EXPECTED_DAYS = [
    ("U1", "2026-06-01", (0, 0), -0.4777, 0, 0.0, (0, 0), (1, 1), 0),
    ("U1", "2026-06-02", (0, 0), -0.3853, 0, 0.5, (1, 1), (2, 2), 1),
    ("U1", "2026-06-06", (9.3333, 9.3333), 1.7876, 1, 0.0, (2, 2), (2, 2), 1),
    ("U1", "2026-06-09", (10.25, 10.25), -0.4777, 0, 0.0, (2, 1), (2, 1), None),
    ("U1", "2026-07-02", (1.8, 2.3333), -0.4469, 0, 0.0, (2, 0), (2, 1), 0),
    ("U2", "2026-06-01", (0, 0), None, 0, 0.0, (0, 0), (1, 1), 0),
    ("U3", "2026-06-01", (0, 0), 0.0, 0, 0.0, (0, 0), (1, 1), 0),
    ("U3", "2026-06-02", (0, 0), 0.0, 0, 0.0, (0, 0), (1, 1), 0),
    ("U3", "2026-06-03", (9.3333, 9.3333), 0.0, 0, 0.0, (0, 0), (1, 1), 0),
]

# Live candidates: (request_id, user, date, login, file, mb, usb, location)
CANDIDATES = [
    (12, "U1", "2026-06-09", "02:15:00", "b1", 1000, True, "L3"),
    (13, "U1", "2026-06-02", "03:00:00", "a1", 100, False, "L1"),
    (14, "U9", "2026-06-09", "11:00:00", "b1", 50, True, "L1"),
]
# Expected six features of each candidate scored alone against the history.
EXPECTED_CANDIDATES = {
    12: (10.25, 1.4917, 0, 1.0, 2, 2),
    13: (3.0, -0.0788, 0, 0.3333, 1, 2),
    14: (0.0, None, 0, 1.0, 1, 1),
}
# Scored in sequence (12 before 13), request 13 sees 12 in its baseline.
SEQUENTIAL_Z_13 = -0.5016


def session_df(spark, rows=HISTORY):
    return spark.createDataFrame(rows, SESSION_LOG)


def catalog_df(spark):
    return spark.createDataFrame(CATALOG, "file_name string, owner_department string, listing_no int, sensitivity string")


def request_df(spark, cands=CANDIDATES):
    rows = []
    for rid, user, date, login, file, mb, usb, loc in cands:
        rows.append((rid, dt.datetime(2026, 8, 2, 0, 0, rid), user, f"name {user}", USERS[user], "role",
                     date, login, login, file, "internal", str(mb), "true" if usb else "false", loc,
                     "10.0.0.9", "app"))
    from riskloom.sources.schemas import INCOMING_SESSIONS
    return spark.createDataFrame(rows, INCOMING_SESSIONS)

"""Small hand-made comment records for rule tests.

All rows are made up for the tests; values are strings, as in the export.
"""

from __future__ import annotations

import calendar
import datetime as dt

from threadpulse.sources.tables import RAW_SCHEMA, WIRE_FIELDS


def epoch(text: str) -> int:
    return calendar.timegm(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").timetuple())


def raw_row(cid, when, article, user, ctype, depth, parent, likes, pick, fields=None):
    """One export row; ``fields`` replaces wire fields by name."""
    row = {
        "approveDate": str(epoch(when) + 60), "articleID": article,
        "articleWordCount": "800", "commentID": str(cid), "commentType": ctype,
        "createDate": str(epoch(when)), "depth": str(depth),
        "editorsSelection": "True" if pick else "False", "inReplyTo": str(parent),
        "parentUserDisplayName": "", "recommendations": str(likes), "sectionName": "World",
        "userDisplayName": f"user{user}", "userID": str(user), "userLocation": "City",
    }
    row.update(fields or {})
    return tuple(row[f] for f in WIRE_FIELDS)


# A small thread: boosts, replies, a reply to a reply, an orphan, a self-reply,
# slot and month boundaries.
THREAD_ROWS = [
    raw_row(1, "2018-01-01 00:10:00", "A", 10, "comment", 1, 0, 10, True),
    raw_row(2, "2018-01-01 00:20:00", "B", 20, "comment", 1, 0, 10, False),
    raw_row(3, "2018-01-01 00:30:00", "A", 20, "userReply", 2, 1, 99, False),
    raw_row(4, "2018-01-01 00:40:00", "A", 30, "userReply", 3, 3, 5, False),
    raw_row(5, "2018-01-01 01:59:59", "C", 40, "comment", 1, 0, 0, False),
    raw_row(6, "2018-01-01 02:00:00", "D", 50, "comment", 1, 0, 1, False),
    raw_row(7, "2018-01-01 03:00:00", "B", 60, "otherReply", 2, 2, 0, False),
    raw_row(8, "2018-01-04 00:00:00", "A", 10, "userReply", 2, 1, 0, False),
    raw_row(9, "2018-01-04 05:00:00", "A", 70, "userReply", 2, 999, 0, False),
    raw_row(10, "2018-01-31 23:59:59", "B", 20, "comment", 1, 0, 20, False),
    raw_row(11, "2018-02-01 00:00:00", "B", 30, "userReply", 2, 10, 0, False),
]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)

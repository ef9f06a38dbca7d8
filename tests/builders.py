"""Small hand-built inputs for tests. Every value here is made up for the tests."""

import datetime as dt
import json

from freespace.schemas import MESSAGE_SCHEMA, POLL_SCHEMA

UTC = dt.timezone.utc

# A made-up reading in the feed's wire format.
EXAMPLE = {
    "grp_identifiant": "001",
    "grp_nom": "Facility 1",
    "grp_statut": 5,
    "grp_disponible": 25,
    "grp_exploitation": 100,
    "grp_complet": 0,
    "grp_horodatage": "2024-01-27T11:00:00+01:00",
    "idobj": "1000",
    "location": {"lon": -1.5536, "lat": 47.2184},
    "disponibilite": 30,
}

T0 = dt.datetime(2024, 1, 27, 10, 0, 0, tzinfo=UTC)


def reading(**changes) -> dict:
    r = dict(EXAMPLE)
    r.update(changes)
    return r


def payload(value) -> bytes | None:
    """JSON bytes for a dict; raw text is encoded as given; None stays None."""
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, str):
        return value.encode("utf-8")
    return json.dumps(value).encode("utf-8")


def messages(spark, rows):
    """rows: (offset, partition, timestamp, value) tuples."""
    data = [(o, p, ts, 0, "feed", None, payload(v)) for o, p, ts, v in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def polls(spark, rows):
    """rows: (poll_id, fetched_at, http_status, body) tuples."""
    return spark.createDataFrame(rows, POLL_SCHEMA)

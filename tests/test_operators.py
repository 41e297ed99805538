"""Edge cases of the operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from velotale.operators import activities as A
from velotale.operators import places as PL
from velotale.operators import reports as R
from velotale.operators import routes as RT
from velotale.operators import tracks as T
from velotale.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def track_rows(spark, streams: dict[int, list | None], athlete: int = 1, fetched: dt.datetime | None = None):
    rows = [
        (aid, athlete, fetched or ts(1), "medium", len(data or []), None if data is None else {"data": data})
        for aid, data in streams.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["tracks"])


def points_of(spark, n: int, aid: int = 1):
    return T.track_points(track_rows(spark, {aid: [[52.1, 4.3]] * n}))


def bands(spark):
    rows = [
        (1, 52.0, 52.2, ["The Hague", "Delft", "Leidschendam"], False),
        (2, 52.2, 52.4, ["Leiden", "Haarlem", "Amsterdam"], False),
        (3, 52.4, 52.6, ["Amsterdam", "Zaanstad", "Alkmaar"], False),
        (4, 51.8, 52.0, ["Rotterdam", "Dordrecht", "Breda"], False),
        (5, 51.4, 51.8, ["Tilburg", "s-Hertogenbosch", "Eindhoven"], False),
        (6, None, None, ["Utrecht", "Almere"], True),
    ]
    return PL.BandRules.from_table(spark.createDataFrame(rows, SCHEMAS["lat_bands"]))


def activity_rows(spark, rows):
    full = [
        (aid, ath, f"act {aid}", typ, start, None, 1000.0, 600, 700, fetched or start + dt.timedelta(hours=2))
        for aid, ath, typ, start, fetched in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["activities"])


def default_route():
    return RT.DefaultRoute(tuple((i, "The Netherlands", f"Stop{i}") for i in range(1, 10)))


def routes_for(spark, streams, fallback=True, types=("ride",)):
    athletes = spark.createDataFrame([(1,), (2,)], "athlete_id long")
    current = activity_rows(spark, [(aid, 1, "Ride", ts(aid), None) for aid in streams])
    return RT.latest_ride_routes(athletes, current, track_rows(spark, streams), bands(spark), default_route(), fallback=fallback)


def payloads(spark, rows):
    return spark.createDataFrame([(aid, ts(i + 1), st, body) for i, (aid, st, body) in enumerate(rows)], SCHEMAS["activity_payloads"])


def calls(spark, rows):
    base = []
    for call_id, key, status, content, day in rows:
        base.append((call_id, key, "place_history", None, None, "Rome", "Italia", "chat-small-1", 1, status, content, 10, 5, ts(day), 100))
    return spark.createDataFrame(base, SCHEMAS["completions"])


def test_wrap_matches_textwrap():
    import textwrap

    text = "  A well-known route   through the polder, " + "x" * 95 + " and back\n home "
    want = textwrap.fill(" ".join(text.split()), width=80, break_long_words=True, break_on_hyphens=True)
    assert R.wrap_text(text) == want
    assert all(len(line) <= 80 for line in want.split("\n"))

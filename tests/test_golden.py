"""A twenty-event example whose report rows were worked out by hand, plus
edge cases built from small literal rows. Values are made up for the tests."""

from __future__ import annotations

import pytest

from webfunnel.config import FunnelConfig
from webfunnel.plans.reports import first_view_report, landing_page_report
from webfunnel.schema import EVENT_SCHEMA

IN = ("internet", "fibre")
OUT = ("tv", "fibre")


def event(user, ts, name, url=None, scope=IN, type_page=None, tracking=None, intent=None, logged=None,
          transaction=None, session_id=1, date="20240101"):
    params = []
    if session_id is not None:
        params.append(("ga_session_id", (None, session_id, None, None)))
    for key, value in (
        ("page_location", url),
        ("univers_affichage", scope[0] if scope else None),
        ("sous_univers", scope[1] if scope else None),
        ("type_page", type_page),
        ("id_tracking", tracking),
        ("is_id_tracking", "true" if tracking else None),
        ("demande_intention", intent),
    ):
        if value is not None:
            params.append((key, (value, None, None, None)))
    props = [("user_logged", (logged, None, None, None, None))] if logged else []
    return (
        date, ts, name, params, None, None, None, user, props, None, None, None, None, "s", "WEB",
        (transaction, None, None, None), date,
    )


GOLDEN = [
    event("u1", 1, "session_start", "/a?x=1", type_page="offre"),
    event("u1", 2, "debug", "/a?x=1", type_page="offre", tracking="c1", intent="nr"),
    event("u1", 3, "page_view", "/a?x=1", type_page="offre", intent="achat"),
    event("u1", 4, "page_view", "/a?x=2", type_page="tunnel_panier", logged="oui"),
    event("u1", 5, "purchase", "/pay", transaction="T1"),
    event("u1", 6, "page_view", "/thanks", type_page="offre"),
    event("u2", 1, "session_start", "/a", type_page="offre"),
    event("u2", 2, "debug", "/a", type_page="offre", tracking="c1", intent="achat"),
    event("u3", 1, "session_start", "/a", type_page="offre"),
    event("u3", 2, "page_view", "/a", type_page="offre"),
    event("u3", 3, "purchase", "/pay", transaction="T3"),
    event("u4", 1, "session_start", "/a", type_page="offre"),
    event("u4", 2, "debug", "/a", type_page="offre", tracking="c1", intent="nr"),
    event("u4", 3, "page_view", "/a", type_page="offre"),
    event("u4", 4, "page_view", "/tv", scope=OUT, type_page="configurateur_offre", logged="oui"),
    event("00000x", 1, "session_start", "/a", type_page="offre"),
    event("00000x", 2, "debug", "/a", type_page="offre", tracking="c1", intent="achat"),
    event("00000x", 3, "page_view", "/a", type_page="offre"),
    event("u6", 1, "session_start", "/a", type_page="offre", session_id=None),
    event("u6", 2, "debug", "/a", type_page="offre", tracking="c1", session_id=None),
]

LOW = FunnelConfig(landing_min_sessions=1, first_view_min_sessions=1)


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, EVENT_SCHEMA)


def test_landing_golden(golden):
    rows = landing_page_report(golden, LOW).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert (r["entry_page"], str(r["event_date"]), r["univers_affichage"], r["sous_univers"], r["id_tracking"]) == (
        "/a", "2024-01-01", "internet", "fibre", "c1")
    assert (r["total_sessions"], r["logged_sessions"], r["progressed_sessions"], r["converted_sessions"],
            r["logged_converted_sessions"]) == (3, 2, 2, 1, 1)
    assert r["average_pages_per_session"] == 2.5
    assert (r["min_pages_to_conversion"], r["max_pages_to_conversion"], r["avg_pages_to_conversion"]) == (3, 3, 3.0)
    assert (r["progression_rate"], r["conversion_rate"]) == (66.7, 33.3)


def test_first_view_golden(golden):
    rows = {r["demande_intention"]: r.asDict() for r in first_view_report(golden, LOW).collect()}
    assert set(rows) == {"achat", "nr"}
    for r in rows.values():
        assert (r["entry_page"], r["type_page"], r["id_tracking"], r["id_tracking_page"]) == ("/a", "offre", "c1", "/a")
    a = rows["achat"]
    assert (a["total_sessions"], a["logged_sessions"], a["progressed_sessions"], a["converted_sessions"],
            a["logged_converted_sessions"]) == (3, 1, 1, 1, 1)
    assert (a["average_pages_per_session"], a["average_unique_pages_per_session"]) == (1.33, 1.33)
    assert (a["min_pages_to_conversion"], a["max_pages_to_conversion"], a["avg_pages_to_conversion"]) == (2, 2, 2.0)
    assert (a["progression_rate"], a["conversion_rate"]) == (33.33, 33.33)
    n = rows["nr"]
    assert (n["total_sessions"], n["logged_sessions"], n["progressed_sessions"], n["converted_sessions"]) == (1, 0, 0, 0)
    assert (n["average_pages_per_session"], n["average_unique_pages_per_session"]) == (1.0, 1.0)
    assert n["min_pages_to_conversion"] is None and n["avg_pages_to_conversion"] is None
    assert (n["progression_rate"], n["conversion_rate"]) == (0.0, 0.0)


def test_repeated_key_takes_greatest_and_strict_fails(spark):
    from pyspark.errors import PySparkException

    from webfunnel.operators.hits import flatten_hits

    row = list(event("u1", 1, "page_view", "/a", type_page="a"))
    row[3] = row[3] + [("type_page", ("b", None, None, None)), ("ga_session_id", (None, 2, None, None))]
    df = spark.createDataFrame([tuple(row)], EVENT_SCHEMA)
    hit = flatten_hits(df).first()
    assert hit["type_page"] == "b"
    assert hit["session_key"] == "u1-1"
    with pytest.raises(Exception) as err:
        flatten_hits(df, FunnelConfig(strict=True)).collect()
    assert isinstance(err.value, (PySparkException, Exception))


def test_first_hit_without_url_drops_session(spark):
    rows = [
        event("u1", 1, "debug", None, tracking="c1", type_page="offre"),
        event("u1", 2, "page_view", "/b", type_page="offre"),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert first_view_report(df, LOW).count() == 0


def test_strip_query_edge_cases(spark):
    from pyspark.sql import functions as F

    from webfunnel.functions.columns import strip_query

    df = spark.createDataFrame([("?a",), ("a#b?c",), ("/p?x=1",), (None,)], "u string")
    got = [r[0] for r in df.select(strip_query(F.col("u"))).collect()]
    assert got == ["", "a#b", "/p", None]


def test_half_up_rounding(spark):
    from pyspark.sql import functions as F

    from webfunnel.functions.columns import half_up

    df = spark.createDataFrame([(201, 200), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, 0.33, 0.67, None]


def test_scope_is_exact_text(spark):
    rows = [
        event("u1", 1, "debug", "/a", scope=("Internet", "fibre"), tracking="c1"),
        event("u2", 1, "debug", "/a", scope=("internet", "terminal"), tracking="c1"),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = first_view_report(df, LOW).collect()
    assert [(r["univers_affichage"], r["sous_univers"]) for r in got] == [("internet", "terminal")]


def test_threshold_edges(spark):
    rows = []
    for i in range(21):
        rows.append(event(f"v{i}", 1, "session_start", "/l", type_page="offre"))
        rows.append(event(f"v{i}", 2, "debug", "/l", tracking="c9", type_page="offre"))
        rows.append(event(f"v{i}", 3, "purchase", "/pay", transaction=f"T{i}"))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert landing_page_report(df).count() == 1
    assert landing_page_report(df.where("user_pseudo_id != 'v0'")).count() == 0
    assert first_view_report(df.where("user_pseudo_id IN ('v0','v1','v2','v3','v4','v5','v6','v7','v8','v9')")).count() == 1
    assert first_view_report(df.where("user_pseudo_id IN ('v0','v1','v2','v3','v4','v5','v6','v7','v8')")).count() == 0


def test_text_folds():
    from webfunnel.functions.text import fold_value, url_normal_form

    assert fold_value(" Internet") == "internet"
    assert fold_value("r\u00e9clamation") == fold_value("re\u0301clamation")
    assert url_normal_form("https://x.example/Offres/#top") == "https://x.example/offres"
    assert url_normal_form("https://x.example/") == "https://x.example/"
    assert url_normal_form("https://x.example/caf%C3%A9") == "https://x.example/café"

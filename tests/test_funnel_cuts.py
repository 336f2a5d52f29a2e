"""Landing report by own dimensions, subtotals and the ordered funnel, against
plain versions over the same sessions and hits."""

from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of_spark
from webfunnel import jobs
from webfunnel.config import FunnelConfig
from webfunnel.functions.columns import bag_first
from webfunnel.operators.sessions import first_view_sessions

LOW = FunnelConfig(landing_min_sessions=1, first_view_min_sessions=1)
COUNTS = ["total_sessions", "logged_sessions", "progressed_sessions", "converted_sessions", "logged_converted_sessions"]


def percent(part, whole, digits):
    return int(10**digits * 100 * part / whole + 0.5 + 1e-9) / 10**digits


def test_own_dimensions_give_the_landing_report(spark, sf001):
    day = jobs.default_day(jobs.events_table(spark, sf001))
    usual = jobs.landing_page_report_job(spark, sf001, day, LOW)
    dims = ["entry_page", "univers_affichage", "sous_univers", "id_tracking"]
    own = jobs.custom_dimension_landing_report_job(spark, sf001, day, day, 1, dims)
    rows = rows_of_spark(own, own.columns)
    assert rows
    assert_same_rows(rows, rows_of_spark(usual, own.columns), "landing report")


def test_landing_sessions_by_device_and_medium(spark, sf001):
    day = jobs.default_day(jobs.events_table(spark, sf001))
    got = {tuple(r)[:4]: r for r in jobs.custom_dimension_landing_report_job(spark, sf001, day, day, 1).collect()}
    events = jobs.one_day(spark, sf001, day)[0].where("event_name = 'session_start'")
    key = F.concat_ws("-", "user_pseudo_id", bag_first("event_params", "ga_session_id", "int_value").cast("string"))
    starts = defaultdict(set)
    for r in events.select(key.alias("k"), "event_timestamp", "device.category", "traffic_source.medium").collect():
        starts[r["k"]].add((r["event_timestamp"], r["category"], r["medium"]))
    groups = defaultdict(list)
    for s in jobs.landing_sessions_job(spark, sf001, day).collect():
        _, device, medium = min(starts[s["session_key"]], key=repr)
        if device is not None and medium is not None:
            groups[s["event_date"], s["univers_affichage"], device, medium].append(s)
    want = {k: v for k, v in groups.items() if any(s["is_converted"] for s in v)}
    assert want and set(got) == set(want)
    for k, sessions in want.items():
        converted = [s for s in sessions if s["is_converted"]]
        assert (got[k]["total_sessions"], got[k]["converted_sessions"]) == (len(sessions), len(converted))
        assert got[k]["conversion_rate"] == percent(len(converted), len(sessions), 1)


def test_subtotals(spark, sf001):
    rows = jobs.report_with_subtotals_job(spark, sf001).collect()
    by_level = defaultdict(dict)
    for r in rows:
        by_level[r["level"]][r["event_date"], r["univers_affichage"], r["sous_univers"], r["entry_page"]] = r
    assert sum(map(len, by_level.values())) == len(rows) and set(by_level) == {"page", "line", "day", "period"}
    sessions = [s for s in first_view_sessions(jobs.day_range(spark, sf001)).collect() if s["entry_page"] is not None]
    for level, size in {"page": 4, "line": 3, "day": 1, "period": 0}.items():
        groups = defaultdict(list)
        for s in sessions:
            dims = (s["event_date"], s["univers_affichage"], s["sous_univers"], s["entry_page"])
            groups[dims[:size] + (None,) * (4 - size)].append(s)
        assert set(groups) == set(by_level[level])
        for key, group in groups.items():
            row = by_level[level][key]
            assert row["visitors"] == len({s["session_key"].rsplit("-", 1)[0] for s in group})
            flags = [(True, s["is_user_logged"], s["is_progressed"], s["is_converted"], s["is_user_logged"] and s["is_converted"]) for s in group]
            assert [row[c] for c in COUNTS] == [sum(f) for f in zip(*flags)]
            assert row["average_pages_per_session"] == pytest.approx(sum(s["page_views"] for s in group) / len(group), abs=0.0051)
            assert row["conversion_rate"] == percent(row["converted_sessions"], len(group), 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ordered_funnel(spark, sf001, folder):
    path = sf001.replace("sf0.01", folder)
    events = jobs.day_range(spark, path)
    sessions = {(s["session_key"], s["event_date"]): s for s in first_view_sessions(events).collect() if s["entry_page"] is not None}
    hits = defaultdict(list)
    for h in jobs.flatten_hits_job(spark, path).where("shard rlike '^[0-9]{8}$' and event_name in ('debug', 'page_view', 'purchase')").collect():
        if h["univers_affichage"] in ("internet", "mobile") and h["sous_univers"] in ("fibre", "terminal"):
            hits[h["session_key"], h["event_date"]].append(h)
    groups = defaultdict(lambda: [[] for _ in range(4)])
    for key, s in sessions.items():
        times = [min(h["event_timestamp"] for h in hits[key])]
        for i, fits in enumerate([lambda h: "configurateur" in (h["type_page"] or ""), lambda h: "tunnel" in (h["type_page"] or ""), lambda h: h["event_name"] == "purchase" and h["transaction_id"] is not None]):
            after = [h["event_timestamp"] for h in hits[key] if fits(h) and (i == 0 or h["event_timestamp"] >= times[-1])]
            if not after:
                break
            times.append(min(after))
        for i, time in enumerate(times):
            groups[s["event_date"], s["univers_affichage"], s["sous_univers"]][i].append((time - times[i - 1]) / 1e6 if i else None)
    want = set()
    for dims, steps in groups.items():
        for i, name in enumerate(["entry", "configurator", "checkout", "purchase"]):
            before = len(steps[i - 1]) if i else 0
            want.add((*dims, i + 1, name, len(steps[i]), round(median(steps[i]), 6) if i and steps[i] else None, percent(before - len(steps[i]), before, 2) if before else None))
    columns = ["event_date", "univers_affichage", "sous_univers", "step_number", "step", "sessions", "median_seconds", "drop_off"]
    got = rows_of_spark(jobs.ordered_funnel_job(spark, path), columns)
    assert len(got) == len(want) and set(got) == want
    assert any(r[3] == 4 and r[5] for r in got)

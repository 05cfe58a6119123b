"""Page sequences, page ranks, endpoints and merge plans against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from linetally.operators import addresses, files, sessions
from linetally.plans import site_jobs
from tests.conftest import lines_df

START = datetime(2024, 3, 4, 23, 0, tzinfo=timezone.utc)
REQUESTS = "path string, offset long, ip string, requested timestamp, request string, status int, bytes long"


def _requests(spark, seed, count=600, clients=25, pages=6):
    """Random made-up requests: short sessions, ties in time, and requests that name no page."""
    pick = random.Random(seed)
    rows = []
    for k in range(count):
        page = f"/p{int(pick.random() ** 2 * pages)}" + pick.choice(["", "", "?a=1", "&b"])
        request = pick.choice([f"GET {page} HTTP/1.1"] * 9 + ["GET", f"GET  {page}", f"GET {page} HTTP/1.1 ", "-"])
        at = START + timedelta(seconds=pick.choice([300, 900]) * pick.randrange(200))
        rows.append((f"f{k % 3}", k, f"c{pick.randrange(clients)}", at, request, pick.choice([200, 404, 500]), pick.choice([None, k])))
    return spark.createDataFrame(rows, REQUESTS), rows


def _walks(rows):
    """The pages of each session, in order."""
    by_client = defaultdict(list)
    for path, offset, ip, at, request, *_ in rows:
        parts = request.split(" ")
        if len(parts) == 3 and all(parts):
            by_client[ip].append((at, path, offset, parts[1].split("?")[0].split("&")[0]))
    for visits in by_client.values():
        walk, last = [], None
        for at, _, _, page in sorted(visits):
            if last is not None and at - last > timedelta(minutes=30):
                yield walk
                walk = []
            walk.append(page)
            last = at
        yield walk


def _frequent(walks, needed):
    """All sequences that at least ``needed`` walks hold, grown page by page."""
    def holds(walk, path):
        rest = iter(walk)
        return all(page in rest for page in path)

    pages, found, level = sorted({p for w in walks for p in w}), {}, [()]
    while level:
        counts = {path + (p,): sum(holds(w, path + (p,)) for w in walks) for path in level for p in pages}
        level = [path for path, n in counts.items() if n >= needed]
        found |= {path: counts[path] for path in level if len(path) > 1}
    return found


@pytest.mark.parametrize(("percent", "least"), [(1, 5), (10, 5), (1, 40)])
def test_click_paths(spark, percent, least):
    table, rows = _requests(spark, 5)
    walks = [w for w in _walks(rows) if len(w) > 1]
    expected = _frequent(walks, max(least, -(-len(walks) * percent // 100)))
    got = {tuple(r["pages"].split(" ")): r["sessions"] for r in sessions.click_paths(table, percent, least).collect()}
    assert got == expected


def test_sessions_go_on_over_midnight(spark):
    """Made-up visits: over one midnight, through two whole days, and with a pause of a second too much at midnight."""
    def visits(client, *seconds):
        midnight = START + timedelta(hours=1)
        return [("f", k, client, midnight + timedelta(seconds=s), f"GET /{k} HTTP/1.1", 200, 1) for k, s in enumerate(seconds)]

    over = visits("a", -900, 900) + visits("b", -900, 901) + visits("c", -900, 900)
    got = {r["pages"]: r["sessions"] for r in sessions.click_paths(spark.createDataFrame(over, REQUESTS), least=1).collect()}
    assert got == {"/0 /1": 2}
    slots = sessions.page_slots(spark.createDataFrame(visits("d", *range(-900, 2 * 86_400 + 901, 1800)), REQUESTS))
    whole = sessions.joined_pages(sessions.joined_pages(slots, 1800, "ip", "span"), 1800, "ip").collect()
    assert [r["pages"] for r in whole] == [[f"/{k}" for k in range(98)]]


def test_click_paths_of_odd_rows(spark):
    """Requests without a client belong to one unnamed client, those without a time are one session, and repeated rows count each."""
    rows = [("f", 1, None, START, "GET /a HTTP/1.1", 200, 1), ("f", 2, None, START, "GET /b HTTP/1.1", 200, 1), ("f", 3, "c", None, "GET /c HTTP/1.1", 200, 1)]
    rows += [(None, None, "c", None, "GET /d HTTP/1.1", 200, 1), ("f", 5, "c", START, None, 200, 1)] + [("f", 6, "c", START, "GET /e HTTP/1.1", 200, 1)] * 2
    got = {r["pages"]: r["sessions"] for r in sessions.click_paths(spark.createDataFrame(rows, REQUESTS), least=1).collect()}
    assert got == {"/a /b": 1, "/d /c": 1, "/e /e": 1}


def test_click_paths_shuffle_whole_sessions_once(spark, monkeypatch):
    """Requests are dealt out once; only sessions cut by the end of a span are shuffled again."""
    table, _ = _requests(spark, 5)
    shuffles, save = [], sessions.saved

    def noted(df, name):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return save(df, name)

    monkeypatch.setattr(sessions, "saved", noted)
    sessions.click_paths(table)
    assert shuffles == [1, 1]


def test_page_importance(spark):
    table, rows = _requests(spark, 6, pages=12)
    rows.append(("f", 10_000, "new", START, "GET /alone HTTP/1.1", 200, 1))
    table = spark.createDataFrame(rows, REQUESTS)
    walks = list(_walks(rows))
    pages = sorted({p for w in walks for p in w})
    moves = Counter((a, b) for w in walks for a, b in zip(w, w[1:]) if a != b)
    links = np.array([[moves[a, b] for b in pages] for a in pages], dtype=float)
    total = links.sum(1, keepdims=True)
    follow = np.where(total > 0, links / np.maximum(total, 1), 1 / len(pages))
    ranks = np.linalg.solve(np.eye(len(pages)) - 0.85 * follow.T, np.full(len(pages), 0.15 / len(pages)))
    got = {r["page"]: r["rank"] for r in sessions.page_importance(table).collect()}
    assert sorted(got) == pages and abs(sum(got.values()) - 1) < 1e-9
    assert np.allclose([got[p] for p in pages], ranks, rtol=1e-3, atol=0)


def test_pages_without_moves_rank_alike(spark):
    rows = [("f", i, f"client{i}", START, f"GET /{i % 2} HTTP/1.1", 200, 1) for i in range(4)]
    got = {r["page"]: r["rank"] for r in sessions.page_importance(spark.createDataFrame(rows, REQUESTS)).collect()}
    assert got == {"/0": 0.5, "/1": 0.5}


def test_page_ranks_travel_as_numbers(spark, monkeypatch):
    """What each round of the ranking saves and sends holds no page names, also when links are dealt to many tasks."""
    table, _ = _requests(spark, 6, pages=12)
    whole, rounds, save = {r["page"]: r["rank"] for r in sessions.page_importance(table).collect()}, [], sessions.saved

    def noted(df, name):
        if name == "page-ranks":
            rounds.append({kind for _, kind in df.dtypes})
        return save(df, name)

    monkeypatch.setattr(sessions, "saved", noted)
    monkeypatch.setattr(sessions, "LINKS_TOGETHER", 20)
    got = {r["page"]: r["rank"] for r in sessions.page_importance(table).collect()}
    assert rounds and all(kinds == {"bigint", "double"} for kinds in rounds)
    assert got == pytest.approx(whole, rel=1e-9)


def _endpoints(pages, limit, done=""):
    """Endpoint of each page, given its remaining segments."""
    found = {page: done for page, rest in pages.items() if not rest}
    groups = defaultdict(dict)
    open_pages = {page: rest for page, rest in pages.items() if rest}
    wide = len({rest[0] for rest in open_pages.values()}) > limit
    for page, rest in open_pages.items():
        groups["*" if wide else rest[0]][page] = rest[1:]
    for segment, group in groups.items():
        found |= _endpoints(group, limit, f"{done}/{segment}")
    return found


def test_endpoint_report(spark):
    pick = random.Random(9)
    paths = ["/", "//", "/a", "/*/b", "/deep" + "/x" * 40]
    paths += [f"/user/{k}/{pick.choice(['cart', 'home'])}" for k in range(30)] + [f"/item/{k}" for k in range(20)]
    paths += [f"/shop/{a}/{b}" for a in range(3) for b in range(8 * (a + 1))] + [f"/v{k % 4}/{k}/z/{k}" for k in range(100)]
    rows = [("f", k, f"c{pick.randrange(9)}", START, f"GET {pick.choice(paths)}{pick.choice(['', '?q=/x', '&a'])} HTTP/1.1", pick.choice([200, 503]), pick.choice([None, 5])) for k in range(2000)]
    rows.append(("f", 5000, "c", START, "GET *no-slash HTTP/1.1", 200, 1))
    visits = [(r[4].split(" ")[1].split("?")[0].split("&")[0], r) for r in rows[:-1]]
    names = _endpoints({page: page[1:].split("/") for page, _ in visits}, 20)
    expected = defaultdict(lambda: [0, set(), 0, 0])
    for page, (_, _, ip, _, _, status, size) in visits:
        row = expected[names[page]]
        row[0], row[2], row[3] = row[0] + 1, row[2] + (status == 503), row[3] + (size or 0)
        row[1].add(ip)
    got = {tuple(r) for r in sessions.endpoint_report(spark.createDataFrame(rows, REQUESTS)).collect()}
    assert got == {(name, n, len(ips), errors, size) for name, (n, ips, errors, size) in expected.items()}


def test_no_requests(spark):
    table = spark.createDataFrame([], REQUESTS)
    for operator in (sessions.click_paths, sessions.page_importance, sessions.endpoint_report, sessions.error_lead_ups, sessions.returning_clients):
        assert operator(table).count() == 0
    assert addresses.busy_address_blocks(lines_df(spark, ["no address"])).count() == 0


def test_lead_up_is_strictly_earlier_and_the_last_of_its_second(spark):
    def row(offset, minutes, status, path="f"):
        return (path, offset, "c", START + timedelta(minutes=minutes), f"r{path}{offset}", status, 1)

    rows = [row(1, 0, 200), row(9, 0, 200), row(2, 0, 200, "g"), row(3, 5, 500), row(4, 5, 200), row(5, 300, 404), row(6, 400, 502), row(7, -9, 503)]
    got = {r["offset"]: r["last_request"] for r in sessions.error_lead_ups(spark.createDataFrame(rows, REQUESTS)).collect()}
    assert got == {3: "rg2", 6: "rf4", 7: None}


def test_lead_ups_of_odd_rows(spark):
    """Errors without client or time are left out, repeated ones stay, and a request that worked counts even without text or time."""
    hour = timedelta(hours=1)
    rows = [
        ("f", 1, "c", START, None, 200, 1), ("f", 2, "c", START + hour, "e", 500, 1), ("f", 2, "c", START + hour, "e", 500, 1), ("f", 3, None, START, "r", 200, 1),
        ("f", 4, None, START + hour, "e", 500, 1), ("f", 5, "c", None, "e", 500, 1), ("f", 6, "d", None, "r", 200, 1), (None, None, "d", START, None, 599, 1), ("f", 7, "d", START, "e", None, 1),
    ]
    got = [tuple(r)[:3] + tuple(r)[4:] for r in sessions.error_lead_ups(spark.createDataFrame(rows, REQUESTS)).collect()]
    assert Counter(got) == {("f", 2, "c", "e", START.replace(tzinfo=None), None): 2, (None, None, "d", None, None, "r"): 1}


def test_lead_ups_parse_and_deal_out_the_log_once(spark, small):
    found = site_jobs.error_lead_ups(spark, small)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate explode(array(split(line") == 1


def test_busy_blocks_leave_out_busy_members(spark):
    keys = ["10.0.3.7"] * 50 + [f"10.0.3.{k}" for k in range(100, 130)] + ["::FFFF:10.9.0.1"] * 9 + ["10.8.0.1"] * 9 + ["10.1.1.01", "256.1.1.1", "x"] * 5 + ["99.0.0.1"] * 2
    got = {tuple(r) for r in addresses.busy_address_blocks(lines_df(spark, [f"{k} -" for k in keys]), percent=10).collect()}
    assert got == {("10.0.3.7/32", 50, 50), ("10.0.3.0/24", 80, 30), ("10.0.0.0/8", 98, 18)}


@pytest.mark.parametrize("chunks", [1, 7])
def test_merge_plan_keeps_its_bounds(spark, chunks):
    pick = random.Random(2)
    names = ["a.parquet", "b.csv", "noending", ".x", "A.PARQUET"]
    rows = [(f"hdfs://n/{pick.choice(['d', 'd/e', 'f g'])}/{k}{pick.choice(names)}", pick.choice([0, 1, pick.randrange(1000)])) for k in range(900)]
    plan = files.small_file_plan(spark.createDataFrame(rows, "path string, length long"), 1000, chunks).collect()
    assert sorted((r.path, r.length) for r in plan) == sorted(r for r in rows if r[1] < 500)
    merged, total, made = Counter(), Counter(), defaultdict(set)
    for r in plan:
        folder, name = r.path.rsplit("/", 1)
        assert (r.folder, r.ending) == (folder, "." + name.rsplit(".", 1)[1] if "." in name else "")
        merged[r.folder, r.ending, r.new_file] += r.length
        total[r.folder, r.ending] += r.length
        made[r.folder, r.ending].add(r.new_file)
    assert max(merged.values()) <= 1000
    assert all(len(made[k]) <= 1 + 2 * total[k] / 1000 for k in made)


def test_jobs_on_the_small_tables(spark, small):
    paths = {r["pages"]: r["sessions"] for r in site_jobs.click_paths(spark, small).collect()}
    assert all(n >= 5 for n in paths.values())
    ranks = [r["rank"] for r in site_jobs.page_importance(spark, small).collect()]
    assert abs(sum(ranks) - 1) < 1e-6 and min(ranks) >= 0.15 / len(ranks) - 1e-12
    assert site_jobs.endpoint_report(spark, small).count() > 0

"""Operator tests on small hand-built rows: golden cases and brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from workmetrics.functions.dates import bucket_start, night_shift_date, time_of_day_text
from workmetrics.functions.keys import agent_key, normalize_queue, spanish_month_start, ticket_from_text
from workmetrics.operators import rules as R
from workmetrics.operators.grains import ratio_by_grain
from workmetrics.operators.intervals import asof_fill, merged_coverage, overlap_sum, sessions, with_overlap


def _overlap(spark, intervals, touching=True):
    slots = spark.createDataFrame([("a", 0, 0, 1800)], "agent STRING, slot INT, s BIGINT, e BIGINT")
    iv = spark.createDataFrame([("a", s, e) for s, e in intervals], "agent STRING, is BIGINT, ie BIGINT")
    out = overlap_sum(slots, iv, ["agent"], ["agent", "slot"], ("s", "e"), ("is", "ie"), touching=touching).collect()
    return (out[0]["overlap_seconds"], out[0]["matches"]) if out else (None, 0)


@pytest.mark.parametrize("iv", [[(300, 900)], [(-300, 600)], [(1200, 2400)]])
def test_overlap_single_interval_is_600(spark, iv):
    assert _overlap(spark, iv)[0] == 600


def test_overlap_sums_adjacent_intervals(spark):
    assert _overlap(spark, [(0, 720), (720, 1440), (1440, 2160)])[0] == 1800


def test_overlap_touching_interval_matches_with_zero(spark):
    assert _overlap(spark, [(-600, 0)]) == (0, 1)
    assert _overlap(spark, [(-600, 0)], touching=False) == (None, 0)


def test_overlap_unmerged_sum(spark):
    assert _overlap(spark, [(0, 600), (300, 900)])[0] == 1200


def _coverage(spark, jobs):
    slots = spark.createDataFrame([("a", "chat", 0, 1800)], "agent STRING, t STRING, s BIGINT, e BIGINT")
    iv = spark.createDataFrame(jobs, "agent STRING, t STRING, js BIGINT, je BIGINT")
    out = merged_coverage(slots, iv, ["agent", "t"], ["agent", "s"], ("s", "e"), ("js", "je")).collect()
    return out[0]["covered_seconds"] if out else 0


def test_merged_coverage_unions_same_type(spark):
    assert _coverage(spark, [("a", "chat", 0, 1200), ("a", "chat", 600, 1500)]) == 1500
    assert _coverage(spark, [("a", "chat", 0, 1200), ("a", "email", 600, 1500)]) == 1200


def test_binned_overlap_equals_naive_join(spark):
    rnd = random.Random(7)
    slots = [("a" if i % 3 else "b", i, i * 1800, i * 1800 + 1800) for i in range(40)]
    ivs = []
    for _ in range(300):
        s = rnd.randrange(-3600, 80000)
        ivs.append(("a" if rnd.random() < 0.7 else "b", s, s + rnd.choice([0, 1, 59, 1800, 3601, 9000])))
    ivs.append(("a", 5000, 4000))  # reversed interval: never pairs
    sdf = spark.createDataFrame(slots, "agent STRING, slot INT, s BIGINT, e BIGINT")
    idf = spark.createDataFrame(ivs, "agent STRING, is BIGINT, ie BIGINT")
    got = {r["slot"]: r["overlap_seconds"] for r in overlap_sum(sdf, idf, ["agent"], ["agent", "slot"], ("s", "e"), ("is", "ie")).collect()}
    want = {}
    for ag, slot, s, e in slots:
        for ia, a, b in ivs:
            if ia == ag and b >= a and b >= s and a < e:
                want[slot] = want.get(slot, 0) + max(0, min(b, e) - max(a, s))
    assert got == want


@pytest.mark.parametrize("touching,span", [(True, 86_400), (False, 86_400), (True, 1800), (True, 5000)])
def test_overlap_of_slots_summed_and_merged_equals_brute_force(spark, touching, span):
    rnd = random.Random(5)
    slots = [(i, "a" if i % 3 else "b", i // 2 * 1800 + rnd.choice([0, 700])) for i in range(100)]
    ivs = [("c", 0, 9000), ("a", 5000, 4000), ("a", None, 4000), ("a", 4000, None)]
    ivs.append(("b", 20_000, 90_000))
    for _ in range(60):
        s = rnd.randrange(-3600, 100_000)
        ivs.append((rnd.choice("ab"), s, s + rnd.choice([0, 1, 59, 600, 1800, 3601])))
    sdf = spark.createDataFrame(slots, "slot INT, agent STRING, s BIGINT")
    idf = spark.createDataFrame(ivs, "agent STRING, is BIGINT, ie BIGINT")
    summed = with_overlap(sdf, idf, ["agent"], "s", 1800, ("is", "ie"), touching, span=span).collect()
    covered = with_overlap(sdf, idf.unionByName(idf), ["agent"], "s", 1800, ("is", "ie"), merged=True, span=span).collect()
    want, union = {}, {}
    for slot, agent, s in slots:
        near = [(a, b) for ia, a, b in ivs if ia == agent and None not in (a, b) and b >= a and a < s + 1800 and (b >= s if touching else b > s)]
        want[slot] = (sum(max(0, min(b, s + 1800) - max(a, s)) for a, b in near), len(near))
        union[slot] = len({t for a, b in near for t in range(max(a, s), min(b, s + 1800))})
    assert len(summed) == len(covered) == len(slots) and 0 < sum(n == 0 for _, n in want.values()) < len(slots)
    assert {r.slot: (r.overlap_seconds, r.matches) for r in summed} == want
    assert {r.slot: r.overlap_seconds for r in covered} == union


def test_overlap_of_slots_shuffles_each_side_once(spark):
    """Merging intervals and summing per slot use the join's partitions."""
    slots = spark.range(100).select("id", F.lit("a").alias("agent"), (F.col("id") * 1800).alias("s"))
    intervals = slots.select("agent", F.col("s").alias("is"), (F.col("s") + 60).alias("ie"))
    for merged in (False, True):
        joined = with_overlap(slots.hint("merge"), intervals, ["agent"], "s", 1800, ("is", "ie"), merged=merged)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2


def test_asof_fill_equals_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    hist = [(k, base + dt.timedelta(minutes=rnd.randrange(0, 3000)), i, rnd.choice(["x", "y", None]))
            for i, k in enumerate(rnd.choice([1, 2]) for _ in range(60))]
    events = [(k, base + dt.timedelta(minutes=rnd.randrange(-100, 3200))) for k in (rnd.choice([1, 2, 3]) for _ in range(80))]
    events.append((1, hist[0][1]))  # an event exactly at a change: the change counts
    h = spark.createDataFrame(hist, "k INT, ts TIMESTAMP, id INT, v STRING")
    e = spark.createDataFrame(events, "k INT, ets TIMESTAMP")
    got = sorted((r["k"], r["ets"], r["out"]) for r in asof_fill(e, h, "k", "ets", "ts", "v", "out", "id").collect())
    want = []
    for k, t in events:
        cands = [(ts, i, v) for hk, ts, i, v in hist if hk == k and ts <= t and v is not None]
        want.append((k, t, max(cands)[2] if cands else None))
    assert got == sorted(want)


@pytest.mark.parametrize("bucket", [3600, 86400, 500])
def test_sessions_equal_brute_force(spark, bucket):
    rnd = random.Random(11)
    rows = []
    for _ in range(200):
        s = rnd.randrange(0, 400000)
        rows.append((rnd.choice(["a", "b"]), s, s + rnd.choice([0, 10, 600, 7200, 90000])))
    # Exact copies and intervals that only touch the previous one.
    rows += [rows[0], rows[1], ("a", rows[2][2], rows[2][2] + 5), ("b", 500000, 500000), ("b", 500000, 503600)]
    df = spark.createDataFrame(rows, "agent STRING, s BIGINT, e BIGINT")
    got = sorted(
        (r["agent"], r["session_start"], r["session_end"], r["intervals"])
        for r in sessions(df, ["agent"], "s", "e", bucket_seconds=bucket).collect()
    )
    want = []
    for ag in ("a", "b"):
        cur = None
        for s, e in sorted((s, e) for a, s, e in rows if a == ag):
            if cur and s <= cur[1]:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    want.append((ag, cur[0], cur[1], cur[2]))
                cur = [s, e, 1]
        if cur:
            want.append((ag, cur[0], cur[1], cur[2]))
    assert got == sorted(want)


def test_night_shift_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2026, 7, 6), 1783306800, "night"), (dt.date(2026, 7, 1), 1782874800, "night"), (dt.date(2026, 7, 6), 1783306800, "morning")],
        "d DATE, u BIGINT, shift STRING",
    )
    got = [r[0] for r in df.select(night_shift_date(F.col("d"), F.col("u"), F.col("shift"))).collect()]
    assert got == [dt.date(2026, 7, 5), dt.date(2026, 7, 1), dt.date(2026, 7, 6)]
    assert df.select(time_of_day_text("u")).first()[0] == "03:00:00"


def test_buckets(spark):
    df = spark.createDataFrame([(dt.date(2026, 8, 13),)], "d DATE")
    got = df.select(*[bucket_start("d", g).alias(g) for g in ("week", "month", "quarter", "semester", "year")]).first()
    assert tuple(got) == (dt.date(2026, 8, 10), dt.date(2026, 8, 1), dt.date(2026, 7, 1), dt.date(2026, 7, 1), dt.date(2026, 1, 1))


def test_keys_and_texts(spark):
    # Made-up emails, comments and labels for the test.
    df = spark.createDataFrame(
        [
            (" Dova.Kelo+test@Support.Example ", "Worked on CT-1234567 ok", "999", " CX_core_cards-limits ", "Marzo 2026"),
            ("a.b@x", "see ticket 7654321 / later", "CT-42", "CX_social_dm", "mes: enero"),
            ("", "ref #4376067 señal 🙂", None, None, "  julio 2026 "),
            (None, "no ref", "n/a", "billing_refunds", ""),
        ],
        "email STRING, comment STRING, ticket STRING, queue STRING, label STRING",
    )
    got = df.select(
        agent_key("email").alias("k"), ticket_from_text("comment", "ticket").alias("t"),
        normalize_queue("queue").alias("q"), spanish_month_start("label").alias("m"),
    ).collect()
    assert [r["k"] for r in got] == ["dova.kelo", "a.b", None, None]
    assert [r["t"] for r in got] == ["1234567", "7654321", "4376067", None]
    assert [r["q"] for r in got] == ["core-cards-limits", "social-dm", None, "billing-refunds"]
    assert [r["m"] for r in got] == [dt.date(2026, 3, 1), None, dt.date(2026, 7, 1), None]


def test_agent_rule_ignores_team(spark):
    facts = spark.createDataFrame(
        [("ana.x", "lead.a", "core-cards", "core", dt.date(2026, 3, 2), 600), ("bo.y", "lead.a", "core-cards", None, dt.date(2026, 3, 2), 600)],
        "agent STRING, lead STRING, squad STRING, team STRING, date DATE, minute_of_day INT",
    )
    raw = spark.createDataFrame(
        [(1, "exclude_window", "Yes ", "agent", "ANA.X", None, None, "social", "2026-03-01", "2026-03-05", "00:00", "23:59",
          None, None, None, None, None, None, ""),
         (2, "exclude_window", "yes", "lead", None, "lead.a", None, "core", "2026-03-01", "2026-03-05", "09:00", "11:00",
          None, None, None, None, None, None, "")],
        "rule_id BIGINT, rule_kind STRING, approved STRING, scope STRING, agent STRING, lead STRING, squad STRING, team STRING, "
        "date_from STRING, date_to STRING, time_from STRING, time_to STRING, new_label STRING, queues STRING, job_text STRING, "
        "shift_hours INT, component STRING, day_pattern STRING, note STRING",
    )
    kept = R.drop_matching(facts, R.typed_rules(raw), R.rule_condition(minute="minute_of_day"))
    # ana.x goes (agent rule, other team); bo.y has a NULL team, so the team-scoped lead rule misses it.
    assert [r["agent"] for r in kept.collect()] == ["bo.y"]


RULE_SCHEMA = (
    "rule_id BIGINT, rule_kind STRING, approved STRING, scope STRING, agent STRING, lead STRING, squad STRING, team STRING, "
    "date_from STRING, date_to STRING, time_from STRING, time_to STRING, new_label STRING, queues STRING, job_text STRING, "
    "shift_hours INT, component STRING, day_pattern STRING, note STRING"
)


@pytest.mark.parametrize("broadcast_limit", [R.RULE_BROADCAST_LIMIT, 0])
def test_flag_matching_equals_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(R, "RULE_BROADCAST_LIMIT", broadcast_limit)
    rnd = random.Random(5)
    agents = ["ana.x", "bo.y", "cy.z", None]
    facts = [
        (i, rnd.choice(agents), "lead.a", "core-cards", rnd.choice(["core", None]),
         dt.date(2026, rnd.randint(1, 4), rnd.randint(1, 28)), rnd.randrange(0, 1440, 30))
        for i in range(300)
    ]
    facts.append(facts[0])  # an exact repeated row keeps both copies
    fdf = spark.createDataFrame(facts, "id INT, agent STRING, lead STRING, squad STRING, team STRING, date DATE, minute_of_day INT")
    rules = [
        (1, "waive_shrinkage", "yes", "agent", "ANA.X", None, None, None, "2026-01-10", "2026-02-20", "00:00", "23:59",
         None, None, None, None, None, None, ""),
        (2, "waive_shrinkage", "yes", "agent", "ana.x", None, None, None, "2026-02-01", "2026-03-31", "08:00", "12:00",
         None, None, None, None, None, None, ""),
        (3, "waive_shrinkage", "yes", "everyone", None, None, None, "core", "2026-04-01", "9000-01-01", "22:00", "23:59",
         None, None, None, None, None, None, ""),
        (4, "waive_shrinkage", "yes", "agent", "bo.y", None, None, None, "2026-03-05", "2026-03-01", "00:00", "23:59",
         None, None, None, None, None, None, ""),
    ]
    typed = R.typed_rules(spark.createDataFrame(rules, RULE_SCHEMA))
    got = sorted(
        (r["id"], r["_hit"])
        for r in R.flag_matching(fdf, typed, R.rule_condition(minute="minute_of_day"), "_hit").collect()
    )

    def hit(f):
        _, agent, _, _, team, d, m = f
        a = agent.lower() if agent else None
        one = a == "ana.x" and dt.date(2026, 1, 10) <= d <= dt.date(2026, 2, 20)
        two = a == "ana.x" and dt.date(2026, 2, 1) <= d <= dt.date(2026, 3, 31) and 480 <= m < 720
        three = team == "core" and d >= dt.date(2026, 4, 1) and m >= 1320
        return bool(one or two or three)  # rule 4 is reversed and matches nothing

    assert got == sorted((f[0], hit(f)) for f in facts)


def test_adherence_worked_example(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2026, 3, d), h * 60.0, r * 60.0) for d, h, r in ((2, 6.5, 8.0), (3, 7.0, 7.5), (4, 6.0, 6.0))],
        "agent STRING, date DATE, adh DOUBLE, req DOUBLE",
    )
    for c in ("manager", "lead", "team", "squad", "district", "shift"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    m = ratio_by_grain(df, F.col("adh"), F.col("req"), "adherence").where("date_granularity = 'month'").first()
    assert round(m["metric_value"], 1) == 90.7


def test_single_csv_is_computed_by_all_tasks(spark, tmp_path):
    from pyspark import TaskContext
    from pyspark.sql import functions as F

    from workmetrics.sources.sinks import write_single_csv

    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    path = write_single_csv(spark.range(0, 40, 1, 4).select("id", task("id").alias("task")), str(tmp_path / "report"))
    assert len(list((tmp_path / "report").glob("*.csv"))) == 1
    found = spark.read.option("header", True).csv(path)
    assert found.count() == 40 and found.select("task").distinct().count() == 4

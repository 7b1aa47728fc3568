import datetime as dt
import json
import random
from estatemill.plans.properties import accepted_typed
from estatemill.schema import ENVELOPE_SCHEMA
from estatemill.sources.tables import fresh_dir
from estatemill.streaming.sessions import follow_sessions, log_off_market, sessions_in, standing_gaps

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def publish(spark, topic, part, sightings):
    """Messages made up for the test: (offset, home, hours since the start)."""
    rows = [(None, json.dumps({"APN": home, "county": "C"}).encode(), "property_listings", 0, offset, START + dt.timedelta(hours=h)) for offset, home, h in sightings]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{topic}/part={part}")


def plain_sessions(times, limit):
    found = []
    for t in sorted(times):
        if found and t - found[-1][1] <= limit:
            found[-1] = (found[-1][0], t, found[-1][2] + 1)
        else:
            found.append((t, t, 1))
    return found


def hours(t):
    return None if t is None else (t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600


def test_sessions_and_gaps_after_every_batch(spark):
    rnd, topic = random.Random(2), fresh_dir(spark, "topic")
    session_root, gap_root = fresh_dir(spark, "sessions"), fresh_dir(spark, "gaps")
    seen, offset, logged = {}, 0, []
    for part in range(2):
        new = []
        for _ in range(40):
            home = rnd.choice("abcde" if part else "abc")
            offset += 1
            # Late sightings come up again and again; 72 and 720 hours are exactly the limits.
            new.append((offset, home, rnd.choice([0, 72, 144, 720, 792, rnd.randrange(2400), 600 * part])))
            seen.setdefault(home, []).append(new[-1][2])
        for h in ([0, 1500], [700])[part]:  # what was a gap turns out to be a shorter one
            offset += 1
            new.append((offset, "q", h))
            seen.setdefault("q", []).append(h)
        publish(spark, topic, part, new + rnd.sample(new, 3))  # some captured twice
        found = follow_sessions(spark, topic, "listings.test_sessions", session_root)
        want = {(h, *s) for h, times in seen.items() for s in plain_sessions(times, 72)}
        assert {(r.APN, hours(r.session_start), hours(r.session_end), r.messages) for r in found.collect()} == want

        log = log_off_market(spark, topic, "listings.test_gaps", gap_root)
        present, gaps = max(t for times in seen.values() for t in times), set()
        for home, times in seen.items():
            runs = plain_sessions(times, 720)
            gaps |= {(home, a[1], b[0]) for a, b in zip(runs, runs[1:])}
            if present - runs[-1][1] > 720:
                gaps.add((home, runs[-1][1], None))
        assert {(r.APN, hours(r.last_seen), hours(r.back_at)) for r in standing_gaps(log).collect()} == gaps
        logged.append(log.count())
    assert logged == sorted(logged) and log.filter("action = 'withdrawn'").count() > 0
    # A further run finds nothing new.
    assert log_off_market(spark, topic, "listings.test_gaps", gap_root).count() == logged[-1]
    assert sessions_in(spark, "listings.test_gaps").count() > 0

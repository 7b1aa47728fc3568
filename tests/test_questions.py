import datetime as dt
import json

from estatemill.plans.questions import ask_once
from estatemill.sources.tables import fresh_dir

SCHEMA = "crawl_id long, url string, fetched_at timestamp, section string, prompt string, fields array<string>"


def requests(spark, prompts):
    """Requests made up for the test, one per prompt."""
    rows = [(i, f"u{i}", dt.datetime(2026, 1, 1), "site_agent", p, ["site_agent_name"]) for i, p in enumerate(prompts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_question_is_asked_once(spark, tmp_path):
    log, store = str(tmp_path / "calls"), fresh_dir(spark, "reply-store")

    def client(fails_on):
        def start():
            def ask(prompt):
                with open(log, "a") as f:
                    f.write(prompt + "\n")
                if prompt == fails_on:
                    raise TimeoutError("busy")
                return json.dumps({"site_agent_name": prompt})

            return ask

        return start

    def calls():
        return sorted(open(log).read().split())

    first = ask_once(requests(spark, ["a", "b", "a", "c"]), store, client("c"), run=1, max_attempts=1, questions_at_once=2)
    assert calls() == ["a", "b", "c"]
    assert {(r.crawl_id, r.asked_in, r.reply) for r in first.collect()} == {(0, 1, '{"site_agent_name": "a"}'), (1, 1, '{"site_agent_name": "b"}'), (2, 1, '{"site_agent_name": "a"}'), (3, None, None)}

    more = requests(spark, ["a", "b", "a", "c", "d", "d"])
    second = ask_once(more, store, client(None), run=2).collect()
    assert calls() == ["a", "b", "c", "c", "d"]  # only what failed or is new
    assert sorted((r.crawl_id, r.asked_in) for r in second) == [(0, 1), (1, 1), (2, 1), (3, 2), (4, 2), (5, 2)]
    asked_for = [json.loads(r.reply)["site_agent_name"] for r in second if r.called]
    assert sorted(asked_for) == ["a", "b", "c", "d"] and all(r.reply for r in second)

    third = ask_once(more, store, client(None), run=3).collect()
    assert calls() == ["a", "b", "c", "c", "d"] and sorted(map(str, third)) == sorted(map(str, second))

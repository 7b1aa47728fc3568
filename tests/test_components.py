import random

from estatemill.operators import components


def test_a_shuffled_chain_settles_in_few_rounds(spark, monkeypatch):
    names = list(range(600))
    random.Random(3).shuffle(names)
    links = [*zip(names, names[1:]), (5000, 5001), (7, 7), (None, 3), (5001, 5000)]
    rounds = []

    def counted(df, purpose, keep=components.stored):
        rounds.append(purpose)
        return keep(df, purpose)

    monkeypatch.setattr(components, "stored", counted)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [*((n, 0) for n in range(600)), (5000, 5000), (5001, 5000)]
    assert len(rounds) <= 12


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []

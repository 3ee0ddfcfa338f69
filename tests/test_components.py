"""Connected components of small graphs."""

from dunning.operators.components import connected_components


def test_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(90, 99)] + [(7, 7), (200, 200), (5, None), (98, 97), (97, 98)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys([*range(90, 99), 100], 90), 200: 200}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

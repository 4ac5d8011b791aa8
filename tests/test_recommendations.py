"""Recommendations are new to the customer and follow the ranking of past orders."""

import datetime as dt

from fornada.plans import recommendations


def test_best_placed_new_flavours(spark, scratch):
    day = dt.date(2024, 1, 1)
    # made-up lines: flavour 1 leads, 2 and 3 tie, "b" has had all but one
    had = [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("b", 3), ("c", 3), ("c", 2), ("c", 7)]
    lines = spark.createDataFrame([(c, day, f) for c, f in had], "client_id string, day date, id_sabor long")
    ranking = recommendations.fit_ranking(lines)
    assert [r.id_sabor for r in ranking.orderBy("place").collect()] == [1, 2, 3, 7]
    found = sorted(tuple(r) for r in recommendations.recommend(lines, ranking, 2).collect())
    assert found == [("a", 1, 2), ("a", 2, 3), ("b", 1, 7), ("c", 1, 1)]
    none = lines.limit(0)
    assert recommendations.recommend(none, recommendations.fit_ranking(none)).count() == 0


def test_the_job_recommends_up_to_five_for_each_customer(spark, sf0001):
    found = recommendations.flavour_recommendations_job(spark, sf0001).toPandas()
    assert len(found) and not found.duplicated(["client_id", "id_sabor"]).any()
    assert (found.groupby("client_id")["rank"].max() == recommendations.RECOMMENDED).all()

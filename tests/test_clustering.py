"""Clustering laws checked by brute force with NumPy."""

import numpy as np
from pyspark.sql import functions as F

from requestlens.operators import clustering
from requestlens.plans import clusters


def _scaled(spark, small):
    rows = clusters.scale_profiles(spark, small).collect()
    return [r.zip_code for r in rows], np.array([r.features for r in rows])


def test_scaled_slots_span_zero_to_one(spark, small):
    _, x = _scaled(spark, small)
    for j in range(x.shape[1]):
        col = x[:, j]
        if col.min() == col.max():
            assert np.allclose(col, 0.5)
        else:
            assert col.min() == 0.0 and col.max() == 1.0


def test_fitted_partition_is_converged(spark, small):
    zips, x = _scaled(spark, small)
    centres = clusters.fit_clusters(spark, small).orderBy("cluster").collect()
    c = np.array([r.centre for r in centres])
    assignment = {r.zip_code: (r.cluster, r.distance) for r in clusters.assign_clusters(spark, small).collect()}
    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    for i, z in enumerate(zips):
        cluster, distance = assignment[z]
        assert d2[i, cluster] <= d2[i].min() + 1e-9
        assert np.isclose(distance, np.sqrt(d2[i, cluster]))
    labels = np.array([assignment[z][0] for z in zips])
    for r in centres:
        members = x[labels == r.cluster]
        assert len(members) == r.members > 0
        assert np.allclose(members.mean(axis=0), r.centre, atol=1e-6)
    assert sum(r.members for r in centres) == len(zips)


def test_elbow_cost_is_the_full_data_cost(spark, small):
    _, x = _scaled(spark, small)
    for r in clusters.elbow_costs(spark, small).collect():
        c = np.array(r.centres)
        expected = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
        assert np.isclose(r.cost, expected) and r.cost >= 0
        assert len(r.centres) <= r.k


def test_ties_go_to_the_lower_centre(spark):
    df = spark.createDataFrame([("a", [0.5, 0.0])], "zip_code string, features array<double>")
    (row,) = clustering.assign_clusters(df, [[1.0, 0.0], [0.0, 0.0]]).collect()
    assert row.cluster == 0 and row.distance == 0.5


def test_members_report_and_top_types_by_brute_force(spark):
    # A made-up assignment and made-up counts.
    assignment = spark.createDataFrame(
        [("10001", 0), ("10002", 0), ("10003", 1), ("00083", 1)], "zip_code string, cluster int"
    )
    pairs = spark.createDataFrame(
        [("10001", t, n) for t, n in [("A", 5), ("B", 4), ("C", 4), ("D", 1), ("E", 1), ("F", 1)]]
        + [("10002", "A", 1), ("10003", "Z", 2), ("00083", "Z", 1), ("00083", "Y", 0)],
        "zip_code string, complaint_type string, requests bigint",
    )
    members = {r.cluster: (r.zip_codes, r.members) for r in clustering.cluster_members(assignment).collect()}
    assert members == {0: (["10001", "10002"], 2), 1: (["00083", "10003"], 2)}
    report = {r.cluster: r.zip_codes for r in clustering.cluster_report(assignment).collect()}
    assert report == {0: "10001, 10002", 1: "00083, 10003"}
    top = {(r.cluster, r.complaint_type): (r.zips, r.members) for r in clustering.cluster_top_types(assignment, pairs).collect()}
    assert top == {
        (0, "A"): (2, 2), (0, "B"): (1, 2), (0, "C"): (1, 2), (0, "D"): (1, 2), (0, "E"): (1, 2),
        (1, "Z"): (2, 2),
    }


def test_sample_does_not_depend_on_partitioning(spark, small):
    scaled = clusters.scale_profiles(spark, small)
    a = sorted(r.zip_code for r in clustering.sample_rows(scaled).collect())
    b = sorted(r.zip_code for r in clustering.sample_rows(scaled.repartition(7)).collect())
    assert a == b


def test_profiles_sum_to_row_counts(spark, small):
    profiles = clusters.zip_profiles(spark, small)
    bad = profiles.where(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x) != F.col("total"))
    assert bad.count() == 0


def test_no_profiles_give_empty_results(spark, small, scratch):
    from requestlens.operators import zips
    from requestlens.plans import inputs

    cleaned = inputs.cleaned_requests(spark, small).where(F.lit(False))
    listed = inputs.taxonomy(spark, small).listed_types
    run = clusters.cluster_zip_codes(spark, cleaned, listed, scratch)
    assert run.assignment.count() == 0 and run.elbow.count() == 0 and run.model_path is None
    scaled = clustering.scale_profiles(clustering.profile_vectors(zips.zip_profiles(cleaned, listed)))
    assert scaled.count() == 0


def test_every_zip_gets_one_nearest_cluster(spark, small):
    found = {r.zip_code: r.cluster for r in clusters.zip_clustering(spark, small).collect()}
    expected = {r.zip_code: r.cluster for r in clusters.assign_clusters(spark, small).collect()}
    assert found == expected and set(found.values()) <= set(range(8))

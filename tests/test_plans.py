from centroidal.plans import lines, reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_broadcasts_the_models(spark, sf001):
    text = plan(reports.assign_nearest(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_member_distances_is_a_broadcast_join(spark, sf001):
    text = plan(reports.member_distances(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_seeding_limits_each_group_before_the_shuffle(spark, sf001):
    text = plan(reports.first_k_vectors(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_line_scans_read_only_needed_columns(spark, sf001):
    text = plan(lines.dataset_dimension_profile(spark, sf001))
    scan = [line for line in text.split("\n") if "point_lines.parquet" in line][0]
    schema = scan.split("ReadSchema")[-1]
    assert "landed_at" not in schema and "line_id" not in schema and "value" in schema


def test_vector_reports_do_not_shuffle(spark, sf001):
    from centroidal.plans import vector_ops

    for query in (vector_ops.vec_add, vector_ops.vec_distance, vector_ops.vec_not_equal):
        assert "Exchange" not in plan(query(spark, sf001))

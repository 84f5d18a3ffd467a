"""Plan shapes that matter at scale."""

from lakeqa import entrypoints as ep


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_payload_is_parsed_once(spark, sf001):
    for query in (ep.parse_payload, ep.message_category_totals, ep.type_mismatches):
        plan = _plan(query(spark, sf001))
        assert plan.count("from_json") <= 2, query.__name__
    plan = _plan(ep.message_category_totals(spark, sf001))
    assert plan.index("Filter") < plan.index("Generate")


def test_aggregates_combine_before_the_exchange(spark, sf001):
    plan = _plan(ep.normalize_category(spark, sf001))
    assert "partial_count" in plan
    plan = _plan(ep.message_category_totals(spark, sf001))
    assert "partial_sum" in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(ep.repeated_payloads(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,transactions)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,timestamp:timestamp>" in plan


def test_nearest_search_reads_the_index_where_it_lies(spark, sf001):
    plan = _plan(ep.nearest_entries(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # One exchange, of the short lists that tasks found; the index is scanned below it.
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("MapInPandas") < plan.index("Scan parquet")

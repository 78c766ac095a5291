"""Plan checks: the physical plans keep the promised shape."""

import pytest

from lakeworks.plans import audit, protect, tables, text

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [audit.audit_operation_classify, audit.bucket_object_activity, audit.data_access_log_flatten,
            audit.table_write_job_audit, audit.newest_audit_entries, audit.principal_hourly_activity,
            protect.nested_path_transform, protect.policy_column_mask, protect.suffix_mask,
            protect.row_access_policy, protect.nested_rebuild, protect.sql_function_apply,
            tables.load_history, tables.load_snapshot_summary, tables.table_as_of_load, tables.tagged_union,
            text.labelled_email_parse, text.text_chunking, text.currency_rate_lookup,
            text.retrieval_context_assembly, text.search_hit_page_context, text.fx_rate_gaps,
            text.dangling_search_hits]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_pair_joins(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIR_NODES), plan


def test_newest_is_a_bounded_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(audit.newest_audit_entries(spark, small_dir))


def test_knn_has_no_pair_join(spark, small_dir):
    plan = plan_of(text.nearest_chunk_search(spark, small_dir))
    assert "FlatMapCoGroupsInPandas" in plan
    assert not any(node in plan for node in PAIR_NODES)


def test_nested_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(audit.data_access_log_flatten(spark, small_dir))
    assert "PushedFilters: [" in plan and "resource.labels.bucket_name" in plan and "logName" in plan

"""Plan checks: scoring and parsing stay narrow and inside the JVM; scans read only what they need."""

from stemline.config import KEYED_TO_PAYLOAD
from stemline.operators.classifiers import fit_pipeline, predict
from stemline.plans import keyed, landed, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_shuffle_or_python(spark, sf001):
    model = fit_pipeline(landed.usable_rows(landed.observations(spark, sf001)), "DecisionTree")
    pred = predict(model, keyed.scorable(keyed.specimens(spark, sf001))).select("id", "predictedLabel")
    plan = _plan(pred)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_payload_parse_runs_in_the_jvm(spark, sf001):
    plan = _plan(messages.parsed_messages(spark, sf001))
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(messages.partition_offset_ranges(spark, sf001))
    assert "ReadSchema: struct<topic:string,kafka_partition:int,msg_offset:bigint>" in plan
    plan = _plan(keyed.validate_keyed_table(spark, sf001))
    assert "station" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_upsert_leaves_the_table_in_place(spark, sf001):
    """The feed is reduced beforehand; neither side is shuffled or sorted when it replaces the table's rows."""
    from stemline.operators.keyed import upsert

    plan = _plan(upsert(keyed.specimens(spark, sf001), keyed.specimen_updates(spark, sf001)))
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan
    assert "BroadcastHashJoin" in plan


def test_latest_update_per_key_is_combined_before_the_shuffle(spark, sf001):
    from stemline.operators.keyed import latest_per_key

    plan = _plan(latest_per_key(keyed.specimen_updates(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan


def test_keyed_scoring_renames_before_the_model(spark, sf001):
    rows = keyed.scorable(keyed.specimens(spark, sf001))
    assert set(KEYED_TO_PAYLOAD.values()) <= set(rows.columns)
    assert not set(KEYED_TO_PAYLOAD) & set(rows.columns)

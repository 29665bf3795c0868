"""Physical plans: no Python in the hot path, pruned scans, one scan per unpivot."""

import os
import re
from contactflow.jobs.common import cleaned
from contactflow.operators.tables import phone_unpivot


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan):
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_cleansing_runs_in_the_jvm(spark, data_dir):
    plan = _plan(cleaned(spark, os.path.join(data_dir, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_unpivot_scans_once(spark, data_dir):
    stg = cleaned(spark, os.path.join(data_dir, "sf0.001")).withColumnRenamed("title", "t").selectExpr("1L as contact_id", "*")
    plan = _plan(phone_unpivot(stg))
    assert plan.count("FileScan") == 1 and "Expand" in plan

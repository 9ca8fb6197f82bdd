"""Plan checks over every job: no Python evaluation, no Cartesian product and no window without partitioning."""

import inspect

import pytest

from metrolens.plans import employment, geography, housing, landed, likeness, panel, population, raking, reports, series, survey, trends

MODULES = [population, geography, employment, housing, survey, series, landed, reports, panel, raking, likeness, trends]


def _jobs():
    jobs = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.startswith("write_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs.append((f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return jobs


JOBS = _jobs()
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "CartesianProduct"]


def _plan_nodes(plan):
    """Every node of a physical plan, looking inside adaptive plans."""
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            stack.append(node.inputPlan())
            continue
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))


def unpartitioned_windows(df):
    """Window operators of ``df``'s plan without partitioning (they put every row in one task)."""
    plan = df._jdf.queryExecution().executedPlan()
    return [
        n.toString()
        for n in _plan_nodes(plan)
        if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()
    ]


def test_the_window_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10)
    assert unpartitioned_windows(df.withColumn("r", F.row_number().over(Window.orderBy("id"))))
    assert not unpartitioned_windows(
        df.withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    )


def test_every_domain_has_jobs():
    modules = {name.split(".")[0] for name, _ in JOBS}
    assert modules == {m.__name__.rsplit(".", 1)[1] for m in MODULES}
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_shape(spark, data_root, name, job):
    df = job(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    assert not unpartitioned_windows(df), f"{name} has a window without partitioning"
    if "BroadcastNestedLoopJoin" in plan:
        # Only a join with a one-row table on a constant key (the single-group median) may be planned this way.
        assert name == "population.median_population", f"{name} plans a nested-loop join"

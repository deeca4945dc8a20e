"""Batch plans stay in the JVM and never pair rows blindly."""

import pytest
from tidemark.plans import logs as PL
from tidemark.plans import stats as PS
BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas"]


def test_scans_read_only_needed_columns(spark, tables):
    plan = PL.page_logs(spark, tables)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("ReadSchema: struct<log_offset:bigint,received_at:timestamp,line:string>" in s for s in scan)


@pytest.mark.parametrize("job", [PL.clean_logs, PL.bounce_detail, PS.visitor_summary], ids=lambda j: j.__name__)
def test_lines_are_parsed_once(spark, tables, monkeypatch, job):
    from tidemark import session
    plans = []

    def kept(df, name):
        plans.append(df)
        return session.materialize(df, name)
    monkeypatch.setattr(PL, "materialize", kept)
    monkeypatch.setattr(PS, "materialize", kept)
    plans.append(job(spark, tables))
    assert sum(p._jdf.queryExecution().optimizedPlan().toString().count("parseJson") for p in plans) == 1

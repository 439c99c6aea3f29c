"""Reports whose profile store is too large to broadcast."""

from collections import Counter

import pytest

from ruleweave.operators import enrich, skew
from ruleweave.plans import decision_job, decision_reports, enrichment_jobs
from table_folders import data_dir


@pytest.mark.parametrize("report", [enrichment_jobs.enrichment_coverage, decision_reports.atomic_mode_pairs])
def test_busy_customers_are_found_without_decoding_messages(spark, monkeypatch, report):
    folder, plans, hot_keys = data_dir("odd"), [], skew.hot_keys
    want = Counter(map(tuple, report(spark, folder).collect()))

    def watched(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return hot_keys(df, *args, **options)
    monkeypatch.setattr(skew, "hot_keys", watched)
    for module in (enrich, decision_job, enrichment_jobs):
        monkeypatch.setattr(module, "LOOKUP_BROADCAST_ROWS", 0, raising=False)
    assert Counter(map(tuple, report(spark, folder).collect())) == want
    assert plans and not any("decode_payload" in plan for plan in plans)

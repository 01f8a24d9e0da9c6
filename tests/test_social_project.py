"""The whole social-ads run: one by one, at once and again."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans import social as S
from tidewater.plans import social_project as P
from tidewater.sources.tables import read_table


def test_runs_one_by_one_and_at_once_give_the_same_mart(spark, small_dir, workdir):
    pages = read_table(spark, small_dir, "api_pages")
    rows = lambda df: sorted(map(str, df.collect()))
    whole = P.process_runs(pages, f"{workdir}/whole")
    assert whole.columns == P.MART_COLUMNS
    expected = rows(whole)

    runs = [r[0] for r in pages.select("run_at").distinct().orderBy("run_at").collect()]
    for group in (runs[:2], runs[2:], runs[1:2]):
        steps = P.process_runs(pages.filter(F.col("run_at").isin(group)), f"{workdir}/steps")
    assert rows(steps) == expected

    metrics = [c for c, _, _ in S.REPORT_METRICS]
    facts = S.creative_daily_fact(S.report_restatement(pages))
    assert rows(whole.select("account_id", "creative_id", "report_date", *metrics)) == rows(facts)
    assert whole.filter("creative_status IS NOT NULL AND campaign_name IS NOT NULL AND account_name IS NOT NULL").count() > 0

"""Tables kept current load by load: merges, stops and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from creditlens.plans import cardfeed, commentary, insights, refresh, risk
from creditlens.sources.stored import StoredTables
from creditlens.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def copy_tables(spark, source, target, names):
    for name in names:
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")


def test_only_touched_partitions_are_written(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "card_txns").withColumn("month", F.date_format("txn_ts", "yyyy-MM"))
    early, late = feed.filter("month < '2024-11'"), feed.filter("month >= '2024-11'")
    cardfeed.merge_transaction_load(spark, scratch, early.drop("month"))
    before = StoredTables(spark, scratch).parts("transactions")
    cardfeed.merge_transaction_load(spark, scratch, late.drop("month"))
    after = StoredTables(spark, scratch).parts("transactions")
    assert {m for m in after if after[m] != before.get(m)} == {"2024-11", "2024-12"}
    merged = cardfeed.merge_transaction_load(spark, scratch, early.drop("month"))
    assert StoredTables(spark, scratch).parts("transactions") == after
    assert rows(merged) == rows(cardfeed.current_txns(spark, sf0001).select(*merged.columns))


def test_a_moved_purchase_leaves_its_month(spark, scratch):
    kind = "txn_id long, ingest_ts timestamp, txn_ts timestamp"
    deliveries = spark.createDataFrame([(1, 10, 0), (2, 10, 0)], "txn_id long, i long, t long").selectExpr(
        "txn_id", "timestamp_seconds(i) ingest_ts", "timestamp_seconds(t) txn_ts")
    moved = deliveries.filter("txn_id = 1").selectExpr("txn_id", "ingest_ts + interval 1 day ingest_ts", "txn_ts + interval 40 days txn_ts")
    cardfeed.merge_transaction_load(spark, scratch, deliveries)
    merged = cardfeed.merge_transaction_load(spark, scratch, moved)
    assert sorted((r.txn_id, r.month) for r in merged.collect()) == [(1, "1970-02"), (2, "1970-01")]
    assert cardfeed.merge_transaction_load(spark, f"{scratch}/none", spark.createDataFrame([], kind)).count() == 0


@pytest.mark.parametrize(("step", "load"), [("put", 0), ("replace", 1), ("put", 1), ("commit", 1)])
def test_rescoring_after_a_stop_and_restated_rows(spark, sf0001, scratch, monkeypatch, step, load):
    """The run stops before a step of a load; then restated rows arrive, and the next run must score all of them."""
    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    copy_tables(spark, sf0001, root, ["encoding_docs", "model_trees", "quarter_snapshots"])
    snapshots = read_table(spark, root, "quarter_snapshots")
    middle = [snapshots.selectExpr("percentile_approx(unix_micros(loaded_at), 0.5)").first()[0]]
    calls, real = [], getattr(StoredTables, step)

    def stop(self, *args):
        calls.append(step)
        if len(calls) > load:
            raise KeyboardInterrupt
        return real(self, *args)

    monkeypatch.setattr(StoredTables, step, stop)
    with pytest.raises(KeyboardInterrupt):
        refresh.incremental_rescoring(spark, root, cutoffs=middle, out_dir=out)
    monkeypatch.undo()
    restated = snapshots.filter("customer_id % 3 = 0").withColumns(
        {"loaded_at": F.col("loaded_at") + F.expr("interval 1 hour"), "balance": F.lit(1).cast("decimal(18,4)"), "salary": F.lit(9).cast("decimal(18,4)")})
    restated.write.parquet(f"{scratch}/restated")
    spark.read.parquet(f"{scratch}/restated").write.mode("append").parquet(f"{root}/quarter_snapshots.parquet")
    spark.catalog.clearCache()
    want = risk.predictions(spark, root).select("customer_id", "quarter_order", "delinquency_probability", "delinquency_label")
    assert rows(refresh.incremental_rescoring(spark, root, cutoffs=[], out_dir=out).drop("loaded_at")) == rows(want)


class CountingBackend:
    """Notes each prompt in a file, and fails for incomes in ``failing`` (a made-up outage)."""

    model_version = "counting-1"

    def __init__(self, path, failing="never"):
        self.path, self.failing = path, failing

    def generate(self, batch, max_new_tokens=250):
        if any(self.failing in m[-1]["content"] for m in batch):
            if len(batch) > 1:
                raise RuntimeError("outage")
        with open(self.path, "a") as notes:
            notes.writelines(f"{hash(m[-1]['content'])}\n" for m in batch)
        if self.failing in batch[0][-1]["content"]:
            raise RuntimeError("outage")
        return [f"A comment on {m[-1]['content'][:60]}".replace("\n", " ") for m in batch]

    def calls(self):
        if not os.path.exists(self.path):
            return 0
        with open(self.path) as notes:
            return len(notes.readlines())


def test_insights_call_the_backend_only_for_changes(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "card_txns")
    at = F.unix_micros("ingest_ts")
    cuts = [int(t) for t in feed.filter("txn_ts >= '2024-12-01'").select(at.cast("double").alias("t")).approxQuantile("t", [0.3, 0.7], 0.0)]
    whole = rows(commentary.spending_insight_job(spark, sf0001, backend=CountingBackend(f"{scratch}/full"), out_dir=f"{scratch}/full-out"))

    backend, out = CountingBackend(f"{scratch}/calls"), f"{scratch}/out"
    seen = 0
    for k, cut in enumerate(cuts):
        part = os.path.join(scratch, f"part{k}")
        copy_tables(spark, sf0001, part, ["borrowers", "peer_averages"])
        feed.filter(at <= cut).write.parquet(f"{part}/card_txns.parquet")
        got = rows(insights.incremental_spending_insights(spark, part, [], backend=backend, out_dir=out))
        want = rows(commentary.spending_insight_job(spark, part, backend=CountingBackend(f"{scratch}/x{k}"), out_dir=f"{scratch}/o{k}"))
        assert got == want and seen < backend.calls() <= seen + len(want)
        seen = backend.calls()
    assert rows(insights.incremental_spending_insights(spark, sf0001, backend=backend, out_dir=out)) == whole
    done = backend.calls()
    assert rows(insights.incremental_spending_insights(spark, sf0001, backend=backend, out_dir=out)) == whole
    assert backend.calls() == done


def test_failed_insights_are_asked_again(spark, sf0001, scratch):
    failing = CountingBackend(f"{scratch}/calls", "- Monthly income: 3,")
    first = insights.incremental_spending_insights(spark, sf0001, [], backend=failing, out_dir=scratch)
    failed = first.filter("error is not null").count()
    assert 0 < failed < first.count() and first.filter("error is not null and comment is not null").count() == 0
    mended = CountingBackend(f"{scratch}/again")
    second = insights.incremental_spending_insights(spark, sf0001, [], backend=mended, out_dir=scratch)
    assert second.filter("error is not null").count() == 0 and mended.calls() == failed


def test_customer_feed_joins_the_four_answers(spark, sf0001, scratch):
    failing = CountingBackend(f"{scratch}/calls", "- Monthly income: 3,")
    feed = {r.customer_id: r for r in insights.customer_insight_feed(spark, sf0001, backend=failing, out_dir=scratch).collect()}
    assert feed.keys() == {r.customer_id for r in read_table(spark, sf0001, "borrowers").collect()}
    current = {r.customer_id: r for r in risk.latest_customer_risk(spark, sf0001).collect()}
    spending = {r.customer_id: r for r in commentary.spending_insight_job(spark, sf0001, backend=failing).collect()}
    loans = {}
    for r in read_table(spark, sf0001, "loan_accounts").collect():
        loans.setdefault(r.customer_id, []).append(r.loan_id)
    assert any(r.error for r in spending.values())
    for i, r in feed.items():
        assert (r.quarter_order, r.reason) == ((current[i].quarter_order, current[i].reason) if i in current else (None, None))
        assert (r.total, r.spending_comment) == ((spending[i].total, spending[i].comment) if i in spending else (None, None))
        assert [x.loan_id for x in r.loan_comments] == sorted(loans.get(i, [])) and r.loans == len(r.loan_comments)
        assert [x.scenario_id for x in r.what_if] == sorted(x.scenario_id for x in r.what_if)
    assert any(r.what_if for r in feed.values()) and all(x.comment for r in feed.values() for x in r.loan_comments)

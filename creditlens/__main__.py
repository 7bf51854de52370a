"""Command line: run one job over a folder of tables.

    python -m creditlens daily-refresh --root /data/bank --out /shared/refresh --model-version risk_gbt_v2

Each job writes its tables below ``--out`` and prints the row counts it reports.
"""

from __future__ import annotations

import argparse

from creditlens.plans import commentary, models, refresh, risk, spending, whatif
from creditlens.session import configured_session, local_session


def _jobs():
    return {
        "daily-refresh": lambda s, a: refresh.daily_risk_refresh(
            s, a.root, model_version=a.model_version, out_dir=a.out),
        "risk-scoring": lambda s, a: risk.risk_scoring_job(
            s, a.root, model_version=a.model_version, out_dir=a.out, model_dir=a.model_dir),
        "incremental-rescoring": lambda s, a: refresh.incremental_rescoring(
            s, a.root, model_version=a.model_version, out_dir=a.out),
        "what-if": lambda s, a: whatif.what_if_job(
            s, a.root, model_version=a.model_version, out_dir=a.out),
        "spending-insights": lambda s, a: commentary.spending_insight_job(
            s, a.root, month=a.month, out_dir=a.out),
        "loan-insights": lambda s, a: commentary.loan_insight_job(s, a.root, out_dir=a.out),
        "monthly-profiles": lambda s, a: spending.monthly_spending_profiles(s, a.root, out_dir=a.out),
        "train-model": lambda s, a: models.train_risk_model(s, a.root, out_dir=a.out),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="creditlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(_jobs()))
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", required=True, help="folder for the job's tables")
    parser.add_argument("--model-version", default=risk.DEFAULT_MODEL)
    parser.add_argument("--model-dir", help="risk-scoring: the --out folder of the train-model run that made the version")
    parser.add_argument("--month", default=spending.DEFAULT_MONTH)
    parser.add_argument("--cores", type=int, help="run on this many local cores instead of the configured master")
    args = parser.parse_args(argv)
    spark = local_session(args.cores) if args.cores else configured_session()
    result = _jobs()[args.job](spark, args)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()

"""Command line: ``python -m cdcweave`` (or ``spark-submit -m``-style launchers).

    python -m cdcweave jobs
    python -m cdcweave query capture_users --root /landed --out /out/user --partition-by customer_id
    python -m cdcweave run-once --root /landed
    python -m cdcweave live --base-url https://upstream.example --cycles 1 --lake /shared/cdc/lake

The session takes its settings (master, ``spark.checkpoint.dir`` and the
rest) from the launcher; this module adds the library's defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cdcweave.plans import jobs, queries
from cdcweave.session import build_session


def job_names() -> list[str]:
    """Every job in :mod:`cdcweave.plans.queries` that takes ``(spark, root)``."""
    out = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ == queries.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cdcweave", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs that read a folder of landed tables")
    q = sub.add_parser("query", help="run one job and write its result as Parquet")
    q.add_argument("name", choices=job_names())
    q.add_argument("--root", required=True, help="folder holding the landed tables")
    q.add_argument("--out", required=True, help="output folder (overwritten)")
    q.add_argument("--partition-by", nargs="*", default=[])
    r = sub.add_parser("run-once", help="both capture phases over everything landed, then stop")
    r.add_argument("--root", required=True)
    lv = sub.add_parser("live", help="poll cycles against the upstream API")
    lv.add_argument("--base-url", required=True)
    lv.add_argument("--lake", required=True, help="lake folder under the shared folder")
    lv.add_argument("--cycles", type=int, default=1)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "query":
        df = getattr(queries, args.name)(spark, args.root)
        w = df.write.mode("overwrite")
        if args.partition_by:
            w = w.partitionBy(*args.partition_by)
        w.parquet(args.out)
    elif args.command == "run-once":
        jobs.sync_run_once(spark, args.root).show(truncate=False)
    elif args.command == "live":
        from cdcweave.plans.lake import Lake
        from cdcweave.plans.live import PriorState, live_cycle, next_cycle
        lake = Lake(spark, args.lake)
        if not lake.commits():
            lake.create()
        prior = PriorState.empty(spark)
        first = next_cycle(lake)
        for cycle in range(first, first + args.cycles):
            print(cycle, live_cycle(lake, prior, args.base_url, cycle))
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m workforce <job> <data_dir> [--out PATH] [--show N]

``<job>`` is a function name in :mod:`workforce.plans.jobs` (for example
``attrition_by_department`` or ``refresh_and_summarize``).  With ``--out``
the result is written there as Parquet; otherwise the first rows are shown.
Under ``spark-submit`` the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import inspect

from workforce.plans import jobs
from workforce.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m workforce", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job == "build_warehouse" and not result.isEmpty():
        raise SystemExit("staging breaks the warehouse's rules; nothing was written")


if __name__ == "__main__":
    main()

"""Run one named job over a folder of tables: ``python -m tickwell <job> <tables_dir> [--out PATH]``.

Jobs are the ``run_<job>`` functions of ``tickwell.plans.queries``. Without
``--out`` the first rows are shown; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse

from tickwell.plans import queries
from tickwell.session import build_session


def job_names() -> list[str]:
    return sorted(name[len("run_"):] for name in dir(queries) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickwell", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(queries, f"run_{args.job}")(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

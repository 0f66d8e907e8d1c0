"""Run one warehouse job from the command line.

    python -m natalis <job> <tables folder> [--set NAME=VALUE] [--show N] [--output PATH] [--master URL]

``<job>`` is any function of ``natalis.plans.jobs`` (for example ``full_build``,
``fact_build`` or ``state_risk_map``); ``python -m natalis --list`` names them.
``--set`` passes a job's own parameters, once for each: ``slice_kpis --set uf=SP --set quarter=2``.
The result is shown, or written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from natalis.plans import jobs
from natalis.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_"))


def job_parameters(job: str, settings: list[str]) -> dict[str, str | int]:
    """Values of ``NAME=VALUE`` settings for a job, as the types it takes."""
    takes = dict(list(inspect.signature(getattr(jobs, job)).parameters.items())[2:])
    values: dict[str, str | int] = {}
    for setting in settings:
        name, given, value = setting.partition("=")
        if not given or name not in takes:
            raise ValueError(f"{job} takes {', '.join(takes) or 'no parameters'}, not {setting!r}")
        values[name] = int(value) if "int" in str(takes[name].annotation) else value
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m natalis", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the registry tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("give a job name (see --list) and the tables folder")
    try:
        parameters = job_parameters(args.job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = build_session(f"natalis-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables, **parameters)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

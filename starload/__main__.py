"""Run one job from the command line and write its result as Parquet.

    python -m starload JOB DATA_DIR OUT_PATH [--format parquet|csv]
    python -m starload --list

JOB is the name of a job function in ``starload.plans`` (for example
``visa_profile``); DATA_DIR holds the input tables; OUT_PATH is replaced.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from starload import plans
from starload.session import build_session


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` function of the plan modules, by name."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"starload.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse arguments and run one job."""
    parser = argparse.ArgumentParser(prog="starload", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir or not args.out_path:
        parser.error(f"need a known job, a data folder and an output path; jobs: {', '.join(sorted(available))}")
    spark = build_session(app_name=f"starload-{args.job}")
    result = available[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out_path)
    else:
        writer.parquet(args.out_path)


if __name__ == "__main__":
    main()

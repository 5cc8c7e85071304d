"""Run one job from the command line.

    python -m spillway placement_summary /data/lob_demo --show 20
    python -m spillway customer_update_merge /data/lob_demo --out /shared/out/merged

The result is shown, written as Parquet with ``--out`` (to a path that must
not exist yet), or just counted.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from spillway.plans import events, layout, loads, payloads, scans, sizing, translog, updates, validation

MODULES = (scans, sizing, validation, payloads, updates, loads, layout, translog, events)


def jobs() -> dict:
    """Every public job ``(spark, data_dir, ...) -> DataFrame`` of the plans."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "data_dir"]
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m spillway", description="Run one spillway job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--show", type=int, default=0, help="show this many rows")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this new path")
    args = parser.parse_args(argv)

    from spillway.session import build_session

    spark = build_session(app_name=f"spillway {args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=60)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()

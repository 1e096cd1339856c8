"""Run one report from the command line.

    python -m mercato kpi_summary /data/retail            # print the report
    python -m mercato rfm_segmentation_run /data/retail --out /data/reports/rfm
    python -m mercato --list

``--out`` writes the report as Parquet to a folder that must not exist yet. ``--state`` names
the folder in which a streaming job keeps its tables and progress: with the same folder, the
next run goes on where this one ended.

    python -m mercato merchant_fee_stream /feeds/cards --state /data/streams/card-fees
"""

from __future__ import annotations

import argparse
import inspect

from mercato.plans import (approx, baskets, cohorts, estimates, explore, history, invoices, merchants, profiling, quality,
                           returning, sales, warehouse)
from mercato.session import build_session
from mercato.streaming import card_bursts, invoice_feed, merchant_feed, return_flags

_MODULES = (quality, explore, warehouse, sales, invoices, cohorts, returning, baskets, merchants, approx,
            estimates, history, profiling, invoice_feed, merchant_feed, card_bursts, return_flags)


def reports() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` function of the plan and streaming modules; those of
    streaming jobs also take the folder they keep their state in."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"] and params[2:] in ([], ["out_folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m mercato", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the report as Parquet to this new folder")
    parser.add_argument("--state", help="folder that a streaming job goes on in")
    parser.add_argument("--list", action="store_true", help="list the reports")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return
    if args.report not in available or not args.data_dir:
        parser.error("unknown report or missing data folder; try --list")
    if args.state and "out_folder" not in inspect.signature(available[args.report]).parameters:
        parser.error(f"{args.report} is no streaming job and keeps no state")
    spark = build_session(f"mercato-{args.report}")
    df = available[args.report](spark, args.data_dir, *([args.state] if args.state else []))
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

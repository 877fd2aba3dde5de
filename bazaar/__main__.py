"""Run one job from the command line and write its result as Parquet.

    python -m bazaar plans.low_stock.low_stock_report_job /data/warehouse /out/low_stock/2026-08-31

The job is named by its module path under ``bazaar`` and function name; it
reads the tables under the warehouse folder and its result is written to a
new output folder.
"""

from __future__ import annotations

import argparse
import importlib

from bazaar.session import build_session
from bazaar.sources.files import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m bazaar", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under bazaar, e.g. plans.orders.sales_velocity_job")
    parser.add_argument("base", help="folder holding the warehouse tables (<name>.parquet)")
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"bazaar.{module_name}"), func_name)
    spark = build_session(args.master, app_name=f"bazaar {func_name}")
    write_table(job(spark, args.base), args.out)


if __name__ == "__main__":
    main()

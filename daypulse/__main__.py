"""Command line: build a feature table from an input folder and save it.

    spark-submit --py-files daypulse.zip daypulse/__main__.py --input DIR --output PATH
    python -m daypulse --input DIR --output PATH [--preset zero_fill] [--format csv]

The session comes from ``spark-submit`` (or a local default); deployment
settings such as the master, memory and ``spark.checkpoint.dir`` belong there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from daypulse.jobs import feature_table
from daypulse.plans import export
from daypulse.plans.features import STRICT, ZERO_FILL
from daypulse.sources.sinks import FORMATS, read_table_back, write_table

PRESETS = {"strict": STRICT, "zero_fill": ZERO_FILL}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="daypulse", description="Build a shop-day feature table.")
    parser.add_argument("--input", required=True, help="folder with user_pay, user_view and shop_info")
    parser.add_argument("--output", required=True, help="output path; must not exist yet")
    parser.add_argument("--rollup", help="saved daily rollup to start from instead of the logs")
    parser.add_argument("--preset", choices=sorted(PRESETS), default="strict")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument("--labels", choices=("true", "legacy"), default="true")
    parser.add_argument("--by-month", action="store_true", help="one folder per year and month")
    parser.add_argument("--single-file", action="store_true", help="write one data file (small outputs only)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("daypulse").getOrCreate()
    spec = PRESETS[args.preset]
    attributes = args.preset == "strict"
    table = feature_table(spark, args.input, spec, args.rollup, labels=args.labels, attributes=attributes)
    partition_by = export.MONTH_COLUMNS if args.by_month else ()
    write_table(table, args.output, args.format, single_file=args.single_file, partition_by=partition_by)
    saved = read_table_back(spark, args.output, args.format, export.feature_schema(spec, attributes))
    export.preview(saved).show(10, truncate=False)


if __name__ == "__main__":
    main()

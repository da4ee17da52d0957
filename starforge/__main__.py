"""Command line: build the star from a folder of Parquet tables, or run the whole load from files.

    python -m starforge build --source /data/registry --out /data/star [--resume]
    python -m starforge etl --companies f.csv --metrics m.csv --activities a.csv \\
        --taxonomy t.csv --jdbc-url jdbc:... --out /data/star
    python -m starforge export --source /data/registry --out /data/star --to /data/export \\
        [--client acme] [--format parquet|delimited]

The session comes from the environment (``PYSPARK_SUBMIT_ARGS`` or
``spark-defaults.conf``); set ``spark.checkpoint.dir`` to shared storage.
The database password is read from the environment variable ``JDBC_PASSWORD``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from .plans import staging, star
from .sources.jdbc import Connection


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge")
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build", help="raw Parquet tables -> cleaned tables, dimensions and fact")
    build.add_argument("--source", required=True, help="folder holding companies.parquet and the other inputs")
    build.add_argument("--out", required=True, help="root folder of the extract, transform and load zones")
    build.add_argument("--resume", action="store_true", help="keep tables a stopped run already completed")

    etl = sub.add_parser("etl", help="raw delimited files -> database table -> every star table")
    for name in ("companies", "metrics", "activities", "taxonomy"):
        etl.add_argument(f"--{name}", required=True, help=f"delimited {name} file or folder")
    etl.add_argument("--jdbc-url", required=True)
    etl.add_argument("--jdbc-user")
    etl.add_argument("--jdbc-connections", type=int, default=staging.CONNECTIONS, help="connections open at a time")
    etl.add_argument("--multiline", action="store_true", help="values of the files may hold line breaks")
    etl.add_argument("--out", required=True)

    export = sub.add_parser("export", help="build (or reuse) the star and store its tables elsewhere")
    export.add_argument("--source", required=True)
    export.add_argument("--out", required=True)
    export.add_argument("--to", required=True, help="export root folder")
    export.add_argument("--client", default="")
    export.add_argument("--format", default="parquet")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starforge-{args.command}").getOrCreate()

    if args.command == "build":
        result = star.build_star(star.read_raw(spark, args.source), args.out, resume=args.resume)
        print(f"fato_empresa: {result.fact.count()} rows; tables under {args.out}")
    elif args.command == "etl":
        props = {k: v for k, v in (("user", args.jdbc_user), ("password", os.environ.get("JDBC_PASSWORD"))) if v}
        files = staging.RawFiles(args.companies, args.metrics, args.activities, args.taxonomy)
        conn = Connection(args.jdbc_url, props)
        fact = staging.run_company_etl(
            spark, files, conn, args.out, connections=args.jdbc_connections, multiline=args.multiline
        )
        print(f"fato_empresa: {fact.count()} rows; tables under {args.out}")
    else:
        result = star.build_star(star.read_raw(spark, args.source), args.out, resume=True)
        summary = staging.export_tables(staging.star_tables(result), args.to, args.client, args.format)
        for row in summary.collect():
            print(f"{row.table_name}: {row.row_count} rows at {row.path}")


if __name__ == "__main__":
    main()

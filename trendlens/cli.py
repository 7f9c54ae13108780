"""Command-line jobs, for ``spark-submit`` or ``python -m trendlens``.

    python -m trendlens ingest   --csv /landing/*.csv --out /warehouse
    python -m trendlens metrics  --out /warehouse
    python -m trendlens refresh  --csv /landing/*.csv --out /warehouse
    python -m trendlens forecast --out /warehouse [--channel "Exact Title"] [--refresh]

``ingest`` writes ``<out>/videos.parquet`` (partitioned by country),
``metrics`` reads it and writes ``top_channels``, ``daily_views`` and
``category_engagement`` next to it, ``refresh`` does both in one run, and
``forecast`` forecasts one channel (or every channel) from the stored
daily views into ``<out>/forecasts`` (the forecast store), keeping stored
forecasts unless ``--refresh`` is given.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from trendlens.operators import forecast as fc
from trendlens.plans import forecast_store, jobs
from trendlens.plans.forecasting import get_or_compute
from trendlens.session import build_session
from trendlens.sources.tables import read_table, table_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("ingest", "metrics", "refresh", "forecast"):
        p = sub.add_parser(name)
        p.add_argument("--out", required=True, help="folder of stored tables")
        if name in ("ingest", "refresh"):
            p.add_argument("--csv", required=True, help="CSV export files (folder, glob or file)")
        if name == "forecast":
            p.add_argument("--channel", help="channel title, spaces around it ignored; all channels when omitted")
            p.add_argument("--refresh", action="store_true", help="recompute stored forecasts")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"trendlens-{args.job}")
    out = args.out.rstrip("/")
    if args.job in ("ingest", "refresh"):
        videos = jobs.ingest_files(spark, args.csv, table_path(out, "videos"),
                                   table_path(out, "cleaning_report"))
        if args.job == "refresh":
            jobs.compute_metrics(videos, out).show(truncate=False)
    elif args.job == "metrics":
        jobs.compute_metrics(read_table(spark, out, "videos"), out).show(truncate=False)
    else:
        daily = read_table(spark, out, "daily_views")
        store = f"{out}/forecasts"
        if args.channel is None:
            if not args.refresh:    # only channels without a stored forecast
                stored = forecast_store.read_store(spark, store).select("channel_title").distinct()
                daily = daily.join(stored, "channel_title", "left_anti")
            forecast_store.save_forecasts(spark, fc.forecast(daily), store)
            forecast_store.read_store(spark, store).groupBy("channel_title").count() \
                .agg(F.count("*").alias("channels")).show()
        else:
            names = spark.createDataFrame([(args.channel,)], "name string")
            get_or_compute(daily, names, store, refresh=args.refresh).orderBy("date").show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

"""Command line: run the linking or the trend job from files to files.

    python -m buzzline link --posts P --comments C --out DIR [--format csv|parquet] [--window-hours 24]
    python -m buzzline trends --series S --daily D --overall O --out FILE_DIR [--format parquet|csv]
    python -m buzzline trends --series S --extracts ROOT --out FILE_DIR

``link`` writes the folders ``DIR/pairs_spark`` (Spark's CSV dialect) and ``DIR/pairs_portable``
(portable CSV) and prints a 20-row preview. ``trends`` writes the indexed adjusted-trend
CSV (nothing when there are no rows), and the status of every requested extract as a table
``FILE_DIR_status``, whose counts it prints. With ``--single-file`` a portable CSV is one file.
"""

from __future__ import annotations

import argparse

from buzzline import exports
from buzzline.plans import linking, trends
from buzzline.session import build_session
from buzzline.sources.extracts import read_daily_extracts, read_overall_extracts
from buzzline.sources.tables import (
    FORUM_COMMENTS,
    FORUM_POSTS,
    TREND_DAILY,
    TREND_OVERALL,
    TREND_SERIES,
    read_table,
)


def _link(args) -> None:
    spark = build_session(app_name="buzzline-link")
    posts = read_table(spark, args.posts, FORUM_POSTS, args.format)
    comments = read_table(spark, args.comments, FORUM_COMMENTS, args.format)
    pairs = linking.link_posts_comments(posts, comments, int(args.window_hours * 3600))
    preview = exports.export_pairs(pairs, f"{args.out}/pairs_spark", f"{args.out}/pairs_portable", single_file=args.single_file)
    preview.show(20, truncate=False)


def _trends(args) -> None:
    spark = build_session(app_name="buzzline-trends")
    series = read_table(spark, args.series, TREND_SERIES, args.format)
    if args.extracts:
        daily = read_daily_extracts(spark, args.extracts)
        overall = read_overall_extracts(spark, args.extracts)
    else:
        daily = read_table(spark, args.daily, TREND_DAILY, args.format)
        overall = read_table(spark, args.overall, TREND_OVERALL, args.format)
    status = f"{args.out.rstrip('/')}_status"
    trends.trend_window_status(series, daily, overall).write.mode("overwrite").parquet(status)
    spark.read.parquet(status).groupBy("kind", "status").count().orderBy("kind", "status").show()
    print(f"status of every requested extract written to {status}")
    written = exports.export_adjusted_trends_csv(series, daily, overall, args.out, args.single_file)
    print(f"adjusted trends written to {args.out}" if written else "no adjusted rows; nothing written")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="buzzline")
    sub = parser.add_subparsers(dest="command", required=True)
    link = sub.add_parser("link", help="pair posts with the comments made soon after them")
    link.add_argument("--posts", required=True)
    link.add_argument("--comments", required=True)
    link.add_argument("--out", required=True)
    link.add_argument("--format", default="csv", choices=["csv", "parquet"])
    link.add_argument("--window-hours", type=float, default=24.0)
    link.set_defaults(run=_link)
    tr = sub.add_parser("trends", help="rescale daily search interest by monthly weights")
    tr.add_argument("--series", required=True)
    tr.add_argument("--daily")
    tr.add_argument("--overall")
    tr.add_argument("--extracts", help="folder with daily/ and overall/ extract files")
    tr.add_argument("--out", required=True)
    tr.add_argument("--format", default="parquet", choices=["csv", "parquet"])
    tr.set_defaults(run=_trends)
    for command in (link, tr):
        command.add_argument("--single-file", action="store_true", help="write a portable CSV as one file")
    args = parser.parse_args(argv)
    if args.command == "trends" and not args.extracts and not (args.daily and args.overall):
        parser.error("trends needs --extracts, or --daily and --overall")
    args.run(args)


if __name__ == "__main__":
    main()

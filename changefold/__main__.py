"""Command line: ``python -m changefold JOB --input DIR [--output DIR]``.

Runs one job over the topic captures in ``--input`` (``<table>.parquet``
files) and writes its outputs under ``--output`` (default: a fresh folder under
the session's ``spark.checkpoint.dir``).  Streaming jobs process everything
available and stop, or run on with ``--every``; running them again with the same
``--output`` resumes.
"""

from __future__ import annotations

import argparse

from changefold.config import build_session, ship_code_with_tasks
from changefold.plans import activity, audience, audit, details, erasure, histories, maintenance, named, pseudonyms, results, tables, topics
from changefold.streaming import history as stream_history
from changefold.streaming import named as stream_named
from changefold.streaming import results as stream_results
from changefold.streaming import tables as stream_tables
from changefold.streaming import traffic
from changefold.streaming.sources import StreamSettings

JOBS = {
    "user_pageviews": histories.user_pageviews,
    "user_pageviews_updates": histories.user_pageviews_updates,
    "user_pageviews_named": named.user_pageviews_named,
    "regional_user_changes": activity.regional_user_changes,
    "page_reach": audience.page_reach,
    "audit_user_pageviews": audit.audit_user_pageviews,
    "repair_user_pageviews": audit.repair_user_pageviews,
    "erase_deleted_users": erasure.erase_deleted_users,
    "pseudonymize_users": pseudonyms.pseudonymize_users,
    "publish_user_pageviews": results.publish_user_pageviews,
    "user_pageviews_report": results.user_pageviews_report,
    "read_schema_versions": results.read_schema_versions,
    "format_log_text": results.format_log_text,
    "format_log_json": results.format_log_json,
    "user_names": details.user_names,
    "rekey_views": tables.rekey_views,
    "copartition": tables.copartition,
    "dedupe_records": topics.dedupe_records,
    "quarantine_invalid_records": topics.quarantine_invalid_records,
    "merge_user_changes": maintenance.merge_user_changes,
    "incremental_user_pageviews": maintenance.incremental_user_pageviews,
    "stream_user_pageviews": stream_history.stream_user_pageviews,
    "stream_coalesced_user_pageviews": stream_history.stream_coalesced_user_pageviews,
    "stream_table_left_join_updates": stream_history.stream_table_left_join_updates,
    "stream_publish_user_pageviews": stream_history.stream_publish_user_pageviews,
    "stream_user_pageviews_table": stream_history.stream_user_pageviews_table,
    "stream_user_pageviews_named": stream_named.stream_user_pageviews_named,
    "stream_regional_traffic": traffic.stream_regional_traffic,
    "stream_latest_by_key": stream_tables.stream_latest_by_key,
    "stream_latest_views": stream_tables.stream_latest_views,
    "stream_decode_topic": stream_results.stream_decode_topic,
    "stream_user_pageviews_report": stream_results.stream_user_pageviews_report,
    "stream_user_names": stream_results.stream_user_names,
    "sink_with_retry": stream_results.sink_with_retry,
}
STREAMS = {name for name in JOBS if name.startswith("stream_")} | {"sink_with_retry"}
PERMISSIVE = {"user_pageviews_report", "user_names"}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="changefold", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--input", required=True, help="folder holding the <table>.parquet captures")
    p.add_argument("--output", help="output folder (default: fresh folder under spark.checkpoint.dir)")
    p.add_argument("--permissive", action="store_true", help="quarantine bad records instead of failing")
    p.add_argument("--every", metavar="INTERVAL", help="let a streaming job run on, e.g. with '10 seconds' between micro-batches")
    args = p.parse_args(argv)
    ship_code_with_tasks()
    spark = build_session(f"changefold-{args.job}")
    kwargs = {"permissive": True} if args.permissive and args.job in PERMISSIVE else {}
    if args.every:
        if args.job not in STREAMS:
            p.error(f"--every is for streaming jobs: {', '.join(sorted(STREAMS))}")
        kwargs["settings"] = StreamSettings({"processingTime": args.every})
    rows = JOBS[args.job](spark, args.input, args.output, **kwargs)
    print(f"{args.job}: {rows.count()} rows")


if __name__ == "__main__":
    main()

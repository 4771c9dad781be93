"""Run one job from the command line.

    spark-submit -m relaymark JOB ROOT [OUTPUT]
    python -m relaymark JOB ROOT [OUTPUT]

``ROOT`` is the folder holding the tables as ``<name>.parquet``.  With
``OUTPUT`` the job's result is written there as Parquet; without it the
first rows are shown.  ``python -m relaymark --list`` names the jobs.

The relays and the streaming lookups also take ``--folder``, ``--topic`` and
``--consumer``.  They keep their state and output in that folder, and the
next run with it publishes only new messages; OUTPUT is then not needed.
The payload-keyed and the UUID-keyed lookup also take the output topic's
folder (``--to``), a start rule (``--start earliest``) and the connection
settings of their store, as a Spark data source with its options:
``--store '{"fmt": "jdbc", "url": "...", "dbtable": "lookup"}'``.
"""

from __future__ import annotations

import argparse
import json
import sys

from relaymark.plans import consumers, lookups, messages, repartition, streams, tables

JOBS = {
    f.__name__: f
    for f in [
        lookups.verdict_label, lookups.exists_primary_key, lookups.exists_row_key,
        lookups.encode_records, lookups.lookup_backfill, lookups.verdict_disagreement,
        lookups.table_hit_counts, lookups.verdict_counts_per_partition,
        lookups.verdict_counts_per_hour, lookups.verdict_totals, lookups.lookup_map,
        lookups.primary_key_read, lookups.wide_row_read, lookups.live_lookup,
        lookups.ordered_verdicts, lookups.rebalance, lookups.map_records,
        messages.decode_payload, messages.payload_key, messages.stable_key,
        messages.random_key, messages.payload_validation, messages.redelivered_records,
        messages.partition_end_offsets, messages.approx_distinct_payloads, messages.dense_ids,
        messages.topic_archive, lookups.enriched_messages, lookups.missed_payloads,
        consumers.broker_start_offsets, tables.key_history, streams.late_matches,
        streams.lookup_latency_per_batch, lookups.verdict_changes, lookups.embedded_keys,
        repartition.topic_repartition, repartition.repartition_positions, streams.rename_recovery,
        consumers.read_coverage, consumers.processing_delay,
        consumers.saved_positions, consumers.unregistered_consumers, consumers.position_resets,
        consumers.consumer_lag, consumers.resume_by_name, consumers.backlog_verdicts,
        tables.empty_wide_rows, tables.store_reconcile, tables.mutation_quarantine,
        tables.keyed_state_as_of, tables.keyed_table_merge, tables.lookup_table_load,
        tables.wide_table_load,
        streams.topic_scan, streams.relay_random_key, streams.relay_renamed_consumer,
        streams.audit_relay, streams.lookup_payload_keyed, streams.lookup_uuid_keyed,
        streams.lookup_live_uuid_keyed, streams.topic_sink, streams.stream_tap,
    ]
}

# Jobs that go on where an earlier run stopped.
RESUMABLE = {
    f.__name__
    for f in [
        streams.relay_random_key, streams.audit_relay, streams.lookup_payload_keyed,
        streams.lookup_uuid_keyed, streams.lookup_live_uuid_keyed,
    ]
}

# Jobs whose store, start rule and output topic can be chosen.
CONNECTED = {streams.lookup_payload_keyed.__name__, streams.lookup_uuid_keyed.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="relaymark", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="name the jobs and stop")
    for name, text in (("folder", "keeps state and output between runs"),
                       ("topic", "topic to read"), ("consumer", "name that saves the positions")):
        parser.add_argument(f"--{name}", help=f"{text} (relays and streaming lookups)")
    parser.add_argument("--to", dest="output_topic", help="folder of the output topic (lookups)")
    parser.add_argument("--start", dest="start_from", choices=["earliest", "latest"], help="start rule, in place of the position tables (lookups)")
    parser.add_argument("--store", type=json.loads, help="connection settings of the lookup store, as JSON (lookups)")
    args = parser.parse_args(argv)
    named = {k: v for k in ("folder", "topic", "consumer") if (v := getattr(args, k))}
    chosen = {k: v for k, v in {"output": args.output_topic, "start_from": args.start_from, "store": args.store}.items() if v}
    if args.list or not args.job:
        for name, f in sorted(JOBS.items()):
            summary = (f.__doc__ or "").strip().splitlines() or [""]
            print(f"{name:32s} {summary[0]}")
        return 0
    if args.job not in JOBS or not args.root:
        parser.error(f"unknown job or missing ROOT: {args.job}")
    if named and args.job not in RESUMABLE:
        parser.error(f"{args.job} takes no --{next(iter(named))}")
    if chosen and args.job not in CONNECTED:
        parser.error(f"{args.job} takes no --to, --start or --store")
    from relaymark.session import build_session

    spark = build_session()
    df = JOBS[args.job](spark, args.root, **named, **chosen)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

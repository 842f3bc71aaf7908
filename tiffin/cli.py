"""Run one job from the command line.

    python -m tiffin JOB TABLES_DIR [--output PATH | --show N]
    python -m tiffin update_order_tables TABLES_DIR --root PATH
    python -m tiffin --list

``TABLES_DIR`` holds the source tables (``order_feed.parquet`` and so on).
With ``--output`` the result is written there as Parquet; otherwise the
first ``--show`` rows are printed. ``--root`` names the folder of tables that
last from run to run. ``--servers`` and ``--topic`` make a job read from or publish
to a Kafka broker; ``--tls`` is a folder with ``ca.pem``, ``client.pem`` and
``client.key`` for mutual TLS. Under ``spark-submit`` the session takes
the submitted configuration; ``spark.checkpoint.dir`` must name a folder
shared by the cluster for jobs that keep tables or checkpoints.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tiffin import settings
from tiffin.plans import drafts, feed, history, streams
from tiffin.sources.kafka import KafkaTopic, MutualTls


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job, by name: the functions each plan module lists in ``__all__``."""
    return {name: getattr(module, name) for module in (feed, history, streams, drafts) for name in module.__all__}


def broker(servers: str, topic: str, tls: str | None) -> KafkaTopic:
    """The broker's topic, with the certificates and key found in folder ``tls``."""
    pem = [(Path(tls) / name).read_text() for name in ("ca.pem", "client.pem", "client.key")] if tls else None
    return KafkaTopic(servers, topic, MutualTls(*pem) if pem else None)


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    if argv is None:
        argv = sys.argv[1:]
    if argv == ["--list"]:
        for name in sorted(available):
            doc = " ".join((available[name].__doc__ or "").split())
            print(f"{name:32s} {doc}")
        return 0
    parser = argparse.ArgumentParser(prog="python -m tiffin", description=__doc__.splitlines()[0])
    parser.add_argument("job", metavar="JOB", choices=sorted(available), help="a job name (see --list)")
    parser.add_argument("tables_dir", metavar="TABLES_DIR", help="folder holding the source tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--root", help="folder of the tables that the job continues")
    parser.add_argument("--servers", help="Kafka brokers, as HOST:PORT,...")
    parser.add_argument("--topic", help="the order topic on these brokers")
    parser.add_argument("--tls", help="folder with ca.pem, client.pem and client.key")
    args = parser.parse_args(argv)
    if bool(args.servers) != bool(args.topic) or (args.tls and not args.servers):
        parser.error("a broker needs --servers and --topic")
    given = {"root": args.root, "broker": broker(args.servers, args.topic, args.tls) if args.servers else None}
    given = {name: value for name, value in given.items() if value}
    for name in given:
        if name not in inspect.signature(available[args.job]).parameters:
            parser.error(f"{args.job} takes no {name}")

    spark = settings.configure(SparkSession.builder.appName(f"tiffin {args.job}")).getOrCreate()
    result = available[args.job](spark, args.tables_dir, **given)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

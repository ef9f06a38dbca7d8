"""Keep the archive and the live table current from a topic, until stopped.

    python -m freespace.follow --messages /landing/messages --store /data/parking
    python -m freespace.follow --polls /landing/responses --store /data/parking
    spark-submit --packages <Spark's Kafka connector> -m freespace.follow --servers broker:9092 --topic availability --store /data/parking

With ``--polls``, the endpoint's responses are published to a topic folder in the store first. The store
holds ``archive``, ``live``, ``rejects`` (active readings without a facility id) and ``checkpoints``; a
restart goes on where the last run stopped. If one stream fails, all stop and the command fails.
"""

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from freespace.sources import files
from freespace.streaming import jobs as streams


def arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="freespace.follow", description="Archive a feed and keep its live table current until stopped.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="folder in which topic messages land as Parquet")
    source.add_argument("--polls", help="folder in which the endpoint's responses land as Parquet")
    source.add_argument("--servers", help="Kafka servers; needs Spark's Kafka connector")
    parser.add_argument("--topic", default="availability", help="Kafka topic to follow")
    parser.add_argument("--store", required=True, help="folder that keeps the tables and checkpoints")
    parser.add_argument("--every", help="how often to look for messages, such as '600 seconds'; at once by default")
    parser.add_argument("--drain", action="store_true", help="stop when everything that has landed is taken")
    return parser.parse_args(argv)


def start(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    trigger = {"availableNow": True} if args.drain else {"processingTime": args.every} if args.every else None
    archive, live, rejects, checkpoints = (f"{args.store}/{name}" for name in ("archive", "live", "rejects", "checkpoints"))
    if args.polls:
        polls = files.read_poll_stream(spark, args.polls)
        if args.drain:
            # Publish all of it first; what follows then drains the topic.
            streams.start_publishing(polls, f"{args.store}/topic", f"{checkpoints}/publish", trigger).awaitTermination()
        return streams.start_polls_to_live(polls, f"{args.store}/topic", archive, live, checkpoints, rejects, trigger)
    messages = files.read_message_stream(spark, args.messages) if args.messages else files.read_topic(spark, args.servers, args.topic)
    return streams.start_pipeline(messages, archive, live, checkpoints, rejects, trigger)


def main(argv: list[str] | None = None) -> int:
    args = arguments(argv)
    spark = SparkSession.builder.appName("freespace-follow").getOrCreate()
    streams.run_until_stopped(start(spark, args))
    return 0


if __name__ == "__main__":
    sys.exit(main())

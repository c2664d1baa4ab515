"""Product-review and social-mention analytics. Without a command, prints the Daily mentions table."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.feed.panels import daily_counts
from earshot.feed.search import Search
from earshot.jobs.capture_table import load_captures
from earshot.jobs.crawl_plan import CrawlQueue
from earshot.jobs.csv_delivery import CsvDelivery
from earshot.jobs.dashboard_exports import (
    export_daily_mentions,
    export_latest_mentions,
    export_sentiment,
)
from earshot.jobs.incremental_crawl import IncrementalCrawler
from earshot.jobs.review_crawl import archive_transport, export_crawls
from earshot.jobs.review_files import export_review_files
from earshot.jobs.run_archive import RunArchive
from earshot.jobs.search_report import publish_search_report
from earshot.jobs.stores import ActivityStore, CardArchive, ReachStore, ReviewStore
from earshot.models.ratings import check_ratings
from earshot.models.sentiment import label_feed
from earshot.operators.daily_table import daily_table
from earshot.plans.catalog import QUERIES
from earshot.reviews.request import LOCALE, for_products
from earshot.reviews.search_index import ReviewIndex
from earshot.session import build_session, build_local_session
from earshot.sinks.exports import write_csv, write_table
from earshot.sources.fetch import Transport
from earshot.sources.tables import read_table, stream_table
from earshot.sources.transports import http_transport
from earshot.streaming.backfill import backfill, resume_backfill
from earshot.streaming.mentions import (
    DailyMentions,
    LatestMentions,
    PostingSessions,
    SearchAlerts,
    SentimentWindows,
)
from earshot.streaming.reviews import CrawlMonitor, RatingBoard, ReviewIngest
from earshot.streaming.unanswered import UnansweredReviews
from earshot.workspace import materialize

# Each store with the table that it merges.
STORES = {
    "reviews": (ReviewStore, "review_pages"),
    "activity": (ActivityStore, "dashboard_runs"),
    "cards": (CardArchive, "dashboard_runs"),
    "reach": (ReachStore, "mentions"),
}
# Each training job with the table that it learns from.
MODELS = {"sentiment": (label_feed, "mentions"), "ratings": (check_ratings, "reviews")}
# Each streaming job with the stored tables that it looks things up in.
STREAMS = {
    "review-ingest": (ReviewIngest, ["products"]),
    "crawl-monitor": (CrawlMonitor, []),
    "rating-board": (RatingBoard, []),
    "unanswered-reviews": (UnansweredReviews, []),
    "daily-mentions": (DailyMentions, []),
    "search-alerts": (SearchAlerts, ["saved_searches"]),
    "sentiment-windows": (SentimentWindows, []),
    "latest-mentions": (LatestMentions, ["saved_searches"]),
    "posting-sessions": (PostingSessions, []),
}


class Commands:
    """One method per command. Each returns a table, the first rows of which are printed."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def daily(self) -> DataFrame:
        """Print the feed's mentions per day, with a column per source."""
        counts = materialize(daily_counts(self._table("mentions"), self.args.tz))
        return daily_table(counts, ["days"], self.args.source, fill=0).orderBy("days")

    def query(self) -> DataFrame:
        """Run a ready-made query."""
        result = QUERIES[self.args.name](self.spark, self.args.data)
        return (
            write_table(result, f"{self.args.out}/{self.args.name}")
            if self.args.out
            else result
        )

    def _live_crawls(self, products: DataFrame) -> tuple[DataFrame, Transport]:
        args = self.args
        wanted = for_products(products, args.product) if args.product else products
        crawls = wanted.select(
            "product_id", F.lit(args.crawl_id).cast("bigint").alias("crawl_id")
        )
        secrets = {name: os.environ[variable] for name, variable in args.secret}
        return crawls, http_transport(secrets, concurrency=args.concurrency)

    def crawl(self) -> DataFrame:
        """Crawl a live review service and export the Reviews table; prints the failed crawls."""
        args = self.args
        products = self._table("products")
        crawls, transport = self._live_crawls(products)
        return export_crawls(
            crawls, products, transport, args.out, base_url=args.url, locale=args.locale
        ).failures

    def plan_crawls(self) -> DataFrame:
        """Replace the work list by the products that are due for a crawl; prints them."""
        captures = self._table("review_pages")
        products = self._table("products")
        return (
            CrawlQueue(self.spark, self.args.out).plan(captures, products).filter("due")
        )

    def crawl_new(self) -> DataFrame:
        """Add a live service's new reviews to the store, reading only until stored ones appear; prints the outcomes."""
        args = self.args
        crawler = IncrementalCrawler(self.spark, self.args.out)
        products = (
            CrawlQueue(self.spark, args.out).read()
            if args.due
            else self._table("products")
        )
        crawler.run(*self._live_crawls(products), base_url=args.url, locale=args.locale)
        return crawler.crawls().filter(F.col("crawl_id") == args.crawl_id)

    def recrawl_new(self) -> DataFrame:
        """Fill the store of crawl-new from the recorded crawls, offline; prints the outcomes."""
        captures = self._table("review_pages")
        crawler = IncrementalCrawler(self.spark, self.args.out)
        crawler.run(captures, archive_transport(captures))
        return crawler.crawls()

    def index_reviews(self) -> DataFrame:
        """Add new reviews to the full-text index; prints the best review of each saved search."""
        index = ReviewIndex(self.spark, self.args.out, self.args.buckets)
        index.add(self._table("reviews"), self._table("stop_words"))
        return index.search(self._table("saved_searches"), k=1)

    def find_reviews(self) -> DataFrame:
        """Print the indexed reviews that are most relevant to some words."""
        asked = self.spark.range(1).select(
            F.col("id").alias("search_id"), F.lit(self.args.words).alias("keyword")
        )
        return (
            ReviewIndex(self.spark, self.args.index)
            .search(asked, self.args.rows)
            .drop("search_id")
            .orderBy("rank")
        )

    def recrawl(self) -> DataFrame:
        """Rerun the recorded crawls offline and export the Reviews table; prints the failed crawls."""
        captures = self._table("review_pages")
        products = self._table("products")
        return export_crawls(
            captures, products, archive_transport(captures), self.args.out
        ).failures

    def export_files(self) -> DataFrame:
        """Export the Reviews table from a folder of saved responses."""
        return export_review_files(
            self.args.captures,
            self._table("products"),
            self.args.out,
            strict=self.args.strict,
        )

    def load_captures(self) -> DataFrame:
        """Add a folder's new capture files to the capture table."""
        return (
            load_captures(self.spark, self.args.captures, f"{self.args.out}/captures")
            .groupBy("kind")
            .count()
        )

    def export_dashboard(self) -> DataFrame:
        """Export the Daily mentions, Sentiment and Latest mentions tables of all dashboard runs."""
        runs = self._table("dashboard_runs")
        export_daily_mentions(runs, self.args.out)
        export_sentiment(runs, self.args.out)
        return export_latest_mentions(runs, self.args.out, strict=self.args.strict)

    def archive_runs(self) -> DataFrame:
        """Archive the dashboard runs under their time tags; prints those that stopped early."""
        archive = RunArchive(self.spark, self.args.out)
        add = archive.store if self.args.again else archive.resume
        add(self._table("dashboard_runs"))
        write_csv(archive.stopped_runs(), f"{self.args.out}/stopped_runs")
        return archive.stopped_runs()

    def export_run(self) -> DataFrame:
        """Archive any new dashboard runs, and export the three tables of one time tag as CSV."""
        archive = RunArchive(self.spark, self.args.out)
        archive.resume(self._table("dashboard_runs"))
        run_tag = self.args.tag or archive.summary().agg(F.max("run_tag")).first()[0]
        archive.export(run_tag, self.args.out)
        return archive.summary().filter(F.col("run_tag") == run_tag)

    def deliver_runs(self) -> DataFrame:
        """Write every dashboard run as its own three CSV files; prints the runs that stopped early."""
        delivery = CsvDelivery(self.spark, self.args.out)
        deliver = delivery.resume if self.args.new else delivery.deliver
        deliver(self._table("dashboard_runs"))
        return delivery.stopped_runs()

    def report(self) -> DataFrame:
        """Publish the four panels of one search."""
        search = Search(self.args.keyword, self.args.country, self.args.language)
        mentions = self._table("mentions")
        stop_words = self._table("stop_words")
        return publish_search_report(
            mentions, stop_words, search, self.args.out, self.args.tag
        ).summary

    def merge(self) -> DataFrame:
        """Merge the data folder, as one batch, into a stored table."""
        store_type, table = STORES[self.args.store]
        store = store_type(self.spark, self.args.out)
        store.merge(self._table(table))
        return store.read()

    def train(self) -> DataFrame:
        """Train and save a model, with its predictions and its held-out report."""
        job, table = MODELS[self.args.model]
        return job(self._table(table), self.args.out)

    def stream(self) -> DataFrame:
        """Run a streaming job on the Parquet files that arrive in INBOX/<table>."""
        args = self.args
        job_type, lookups = STREAMS[args.job]
        job = job_type(self.spark, args.out, *map(self._table, lookups))
        if args.backfill:
            backfill(job, args.data, args.inbox, args.backfill)
        else:
            resume_backfill(job, args.inbox)
        streams = [
            stream_table(self.spark, f"{args.inbox}/{name}", name, args.files_per_batch)
            for name in job.inputs
        ]
        if args.every:
            job.start(*streams, every=args.every).awaitTermination()
        else:
            job.catch_up(*streams)
        return job.read()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__)
    parser.add_argument(
        "--data",
        default=".",
        help="folder with the input tables (default: the current one)",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings tuned for that",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print (default: 20)"
    )
    parser.add_argument(
        "--list", action="store_true", help="list the ready-made queries and exit"
    )
    parser.set_defaults(run=Commands.daily, source=None, tz="UTC")
    commands = parser.add_subparsers(metavar="COMMAND")

    def command(
        run: Callable[[Commands], DataFrame], *, writes: bool = True
    ) -> Callable[..., argparse.Action]:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if writes:
            subparser.add_argument(
                "--out", required=True, help="results folder, created if missing"
            )
        return subparser.add_argument

    option = command(Commands.daily, writes=False)
    option(
        "--source",
        action="append",
        help="a source to give a column; may be repeated (default: all)",
    )
    option("--tz", default="UTC", help="zone in which days are counted")

    option = command(Commands.query, writes=False)
    option("name", choices=QUERIES, metavar="NAME", help="see --list")
    option("--out", help="write the result as Parquet to OUT/NAME")

    crawl_options = command(Commands.crawl), command(Commands.crawl_new)
    for option in crawl_options:
        option("--url", required=True, help="the service's address, without a query")
        option(
            "--crawl-id",
            required=True,
            type=int,
            help="give an earlier id to resume that crawl",
        )
        option(
            "--product",
            action="append",
            help="a product to crawl; may be repeated (default: all)",
        )
        option("--locale", default=LOCALE)
        option(
            "--concurrency", type=int, default=4, help="most requests in flight at once"
        )
        option(
            "--secret",
            action="append",
            nargs=2,
            default=[],
            metavar=("PARAM", "ENV"),
            help="from the environment",
        )
    crawl_options[1](
        "--due",
        action="store_true",
        help="crawl only the work list that plan-crawls left in OUT",
    )

    command(Commands.plan_crawls)
    command(Commands.recrawl)
    command(Commands.recrawl_new)

    command(Commands.index_reviews)(
        "--buckets", type=int, default=256, help="parts of a new index (default: 256)"
    )
    option = command(Commands.find_reviews, writes=False)
    option("words")
    option("--index", required=True, help="the results folder of index-reviews")

    option = command(Commands.export_files)
    option("captures", help="folder that holds reviews/<capture_id>.json")
    option(
        "--strict",
        action="store_true",
        help="fail on any fault instead of setting it aside",
    )

    command(Commands.load_captures)(
        "captures", help="folder that holds <kind>/<capture_id>.<extension>"
    )
    command(Commands.export_dashboard)(
        "--strict", action="store_true", help="fail on any incomplete card"
    )
    command(Commands.archive_runs)(
        "--again", action="store_true", help="also replace runs that are stored already"
    )
    command(Commands.deliver_runs)(
        "--new", action="store_true", help="skip the runs that are delivered already"
    )
    command(Commands.export_run)("--tag", help="yyyyMMdd-HHmmss (default: the latest)")

    option = command(Commands.report)
    option("keyword")
    option("--country")
    option("--language")
    option("--tag", help="yyyyMMdd-HHmmss (default: now, in UTC)")

    command(Commands.merge)("store", choices=STORES)
    command(Commands.train)("model", choices=MODELS)

    option = command(Commands.stream)
    option("job", choices=STREAMS)
    option("--inbox", required=True)
    option(
        "--backfill",
        type=int,
        metavar="BATCHES",
        help="for a new job: first feed it the stored tables",
    )
    option(
        "--files-per-batch",
        type=int,
        help="bounds a batch after a long pause (default: all new files)",
    )
    option(
        "--every",
        metavar="INTERVAL",
        help='keep running, such as every "1 minute" (default: catch up and stop)',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.list:
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    spark = SparkSession.getActiveSession() or (
        build_local_session(args.local) if args.local else build_session()
    )
    args.run(Commands(spark, args)).show(args.rows, truncate=60)

"""Loading the feed files of all markets from storage."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.blank import all_blank
from ..operators.store import append_to_audit
from ..session import work_dir
from ..sources.feed_files import ParserSettings, read_market_files
from .feeds import FEEDS, FeedLoad, map_feed
from .markets import Market


@dataclass(frozen=True)
class FileLoads:
    """The loads of all entities found in a folder of feed files."""

    loads: list[FeedLoad]

    def records(self) -> DataFrame:
        """Accepted records of all entities in one shape: their fields as text, and the amount of ledger lines."""
        parts = []
        for load in self.loads:
            columns = load.job.columns
            own = [c for c in columns[columns.index("channel") + 1:columns.index("country")] if c not in ("_id", "amount")]
            amount = F.col("amount") if "amount" in columns else F.lit(None).cast("double")
            parts.append(load.accepted.select("file_path", F.lit(load.job.entity).alias("entity"), "channel",
                                              F.array(*[F.col(c).cast("string") for c in own]).alias("fields"), amount.alias("amount")))
        return reduce(DataFrame.unionByName, parts)

    def rejected(self) -> DataFrame:
        """Rejected rows of all entities with their item numbers and messages."""
        return reduce(DataFrame.unionByName, [load.rejects_with_messages() for load in self.loads])


def load_files(spark: SparkSession, root: str, markets: dict[str, Market], settings: dict[str, ParserSettings]) -> FileLoads:
    """Load the files in every market's live and staging folder below ``root``.

    Each market's parser types come from its configuration, and separator, quote mark and
    encodings from ``settings``. Files are parsed once, into a table in the shared work folder,
    from which every entity is mapped; a market without files adds nothing.
    """
    found = [read_market_files(spark, root, market, settings.get(name, ParserSettings()), set(FEEDS)) for name, market in markets.items()]
    found = [rows for rows in found if rows is not None]
    if not found:
        raise FileNotFoundError(f"no feed folder of any market below {root}")
    path = work_dir(spark, "feed-rows")
    reduce(DataFrame.unionByName, found).write.parquet(path)
    rows = spark.read.parquet(path)
    loads = []
    for job in FEEDS.values():
        market = markets.get(job.market_id)
        if market is None:
            continue
        own = rows.where(F.col("file_path").startswith(market.path_prefix) & (F.col("sheet") == (job.sheet or 0)) & (F.col("row_no") >= 1))
        if job.source == "sheet":
            cells = [F.col("cells")]
            own = own.where(~all_blank("cells"))
        else:
            cells = [F.get("cells", place).alias(field.source) for place, field in enumerate(job.fields)]
        loads.append(map_feed(own.select("file_path", F.col("row_no").alias(job.row_col), *cells), job, market, copies=False))
    return FileLoads(loads)


def accepted_records(spark: SparkSession, root: str, markets: dict[str, Market], settings: dict[str, ParserSettings]) -> DataFrame:
    """``load_files`` with the rejected rows written to an audit table in the shared work folder."""
    loads = load_files(spark, root, markets, settings)
    append_to_audit(loads.rejected(), work_dir(spark, "file-rejects"), "1")
    return loads.records()

"""Routing object paths to jobs, markets and required feeds.

Routing rules and markets are configuration, read once and turned into
literal expressions: a chain of anchored regex tests for the rules and a map
lookup for the market folders. Classifying a backlog of any size is then one
projection over the notification table, with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.markets import Market, RequiredFeed, Route
from ..sources.tables import channel_of, directory_of, file_name, path_segment


def anchored(pattern: str) -> str:
    """The regex matched at the start of the text only."""
    return r"\A(?:" + pattern + ")"


def routed(path: Column, routes: list[Route], attr: str) -> Column:
    """``attr`` of the matching rule with the highest ``rule_no``; null if none matches."""
    out = F
    for r in sorted(routes, key=lambda x: -x.rule_no):
        out = out.when(path.rlike(anchored(r.pattern)), F.lit(getattr(r, attr)))
    return out.otherwise(F.lit(None).cast("string")) if routes else F.lit(None).cast("string")


def market_of(path: Column, channel: Column, markets: dict[str, Market]) -> Column:
    """The market whose folder for ``channel`` is the path's folder (with trailing '/')."""
    folders: dict[str, str] = {}
    for m in markets.values():
        # The first market listed for a folder owns it; a map literal cannot repeat a key.
        folders.setdefault("live|" + m.live_prefix, m.market_id)
        folders.setdefault("dark|" + m.dark_prefix, m.market_id)
    if not folders:
        return F.lit(None).cast("string")
    lookup = F.create_map(*[F.lit(x) for kv in folders.items() for x in kv])
    return F.try_element_at(lookup, F.concat(channel, F.lit("|"), directory_of(path)))


def feed_number(name: Column, market_id: Column, markets: dict[str, Market]) -> Column:
    """0-based position of the market's first required feed whose pattern matches the name's start."""
    none = F.lit(None).cast("int")
    out = F
    for m in markets.values():
        inner = F
        for i, f in enumerate(m.required_feeds):
            inner = inner.when(name.rlike(anchored(f.file_pattern)), F.lit(i))
        out = out.when(market_id == m.market_id, inner.otherwise(none) if m.required_feeds else none)
    return out.otherwise(none) if markets else none


def feed_is(markets: dict[str, Market], test: Callable[[RequiredFeed], bool]) -> Column:
    """True for classified notices whose required feed passes ``test``."""
    hits = [(F.col("market_id") == m.market_id) & (F.col("feed_no") == i)
            for m in markets.values() for i, feed in enumerate(m.required_feeds) if test(feed)]
    return F.coalesce(reduce(lambda a, b: a | b, hits, F.lit(False)), F.lit(False))


def classify(notices: DataFrame, routes: list[Route], markets: dict[str, Market], path: str = "path") -> DataFrame:
    """Add brand, country, channel, job_name, target_db, market_id, feed_no and valid."""
    p = F.col(path)
    chan = channel_of(p)
    out = notices.withColumns({
        "brand": path_segment(p, 0),
        "country": path_segment(p, 1),
        "channel": chan,
        "job_name": routed(p, routes, "job_name"),
        "target_db": routed(p, routes, "target_db"),
        "market_id": market_of(p, chan, markets),
    })
    out = out.withColumn("feed_no", feed_number(file_name(p), F.col("market_id"), markets).cast("int"))
    return out.withColumn("valid", F.col("feed_no").isNotNull())


def batch_token(name: Column) -> Column:
    """The file name after its third '_' and before its last '.'."""
    rest = F.regexp_extract(name, r"\A(?:[^_]*_){3}(.*)\z", 1)
    return F.regexp_replace(rest, r"\.[^.]*\z", "")


def latest_notice(notices: DataFrame) -> DataFrame:
    """Per path, the latest notice by event time then event id (an aggregate, not a window)."""
    cols = [c for c in notices.columns if c != "path"]
    order = F.struct("event_time", "event_id")
    return notices.groupBy("path").agg(F.max_by(F.struct(*cols), order).alias("n")).select("path", "n.*")


def current_objects(notices: DataFrame) -> DataFrame:
    """Objects that exist now: paths whose latest notice created them."""
    return latest_notice(notices).where(F.col("event_type").startswith("ObjectCreated"))


def _matches(pattern: str):
    return lambda name: name.rlike(anchored(pattern))


def missing_feeds(present: Column, market_id: Column, markets: dict[str, Market]) -> Column:
    """Patterns of non-optional required feeds that no present name matches, in feed order."""
    out = F
    for m in markets.values():
        required = [f.file_pattern for f in m.required_feeds if not f.is_optional]
        miss = [F.when(~F.exists(present, _matches(pat)), F.lit(pat)) for pat in required]
        arr = F.array_compact(F.array(*miss)) if miss else F.array().cast("array<string>")
        out = out.when(market_id == m.market_id, arr)
    return out.otherwise(F.array().cast("array<string>"))

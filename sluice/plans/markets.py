"""Market configuration.

A market names its owner, brands, country, optional language, id prefix, the
upload folders of its live and staging channels, the feeds it requires and
the replace scope of each entity. The table is configuration: it is small and
fixed, so it is read once on the driver (with a size check) and turned into
literals and predicates for the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ..functions.ids import id_prefix
from ..sources.tables import read_table



@dataclass(frozen=True)
class RequiredFeed:
    file_pattern: str
    encoding: str | None
    is_optional: bool
    parser: str
    entities: tuple[str, ...]


@dataclass(frozen=True)
class Lifecycle:
    entity: str
    filter: str | None
    predicate: str


@dataclass(frozen=True)
class Market:
    market_id: str
    brands: tuple[str, ...]
    owner: str
    country: str
    name: str
    language: str | None
    multilanguage: bool | None
    id_prefix: str | None
    live_prefix: str
    dark_prefix: str
    required_feeds: tuple[RequiredFeed, ...]
    lifecycles: tuple[Lifecycle, ...]

    @property
    def path_prefix(self) -> str:
        """``<owner>/<country>/``: the folder tree that holds the market's files."""
        return f"{self.owner}/{self.country}/"

    @property
    def doc_prefix(self) -> str:
        """Prefix of the document ids of the market's primary entity."""
        return id_prefix(self.country, self.owner, self.language, self.multilanguage, self.id_prefix)

    def prefix_of(self, channel: str) -> str:
        return self.dark_prefix if channel == "dark" else self.live_prefix


_CONFIG_CACHE: dict[tuple[str, str, str], list] = {}


def _config_rows(spark: SparkSession, data_dir: str, name: str):
    """Rows of a configuration table, read once per application and folder (see ``forget_config``)."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), name)
    if key not in _CONFIG_CACHE:
        _CONFIG_CACHE[key] = read_table(spark, data_dir, name).collect()
    return _CONFIG_CACHE[key]


def forget_config() -> None:
    """Drop cached configuration so the next job reads the tables again."""
    _CONFIG_CACHE.clear()


def load_markets(spark: SparkSession, data_dir: str) -> dict[str, Market]:
    """All markets by id."""
    out = {}
    for r in _config_rows(spark, data_dir, "markets"):
        feeds = tuple(
            RequiredFeed(f.file_pattern, f.encoding, bool(f.is_optional), f.parser, tuple(f.entities or ()))
            for f in (r.required_feeds or ())
        )
        cycles = tuple(Lifecycle(lc.entity, lc.filter, (lc.predicate or "and").lower())
                       for lc in (r.lifecycles or ()))
        out[r.market_id] = Market(r.market_id, tuple(r.brands or ()), r.owner, r.country, r.name,
                                  r.language, r.multilanguage, r.id_prefix, r.live_prefix,
                                  r.dark_prefix, feeds, cycles)
    return out


@dataclass(frozen=True)
class Route:
    rule_no: int
    pattern: str
    config_file: str
    job_name: str
    target_db: str


def load_routes(spark: SparkSession, data_dir: str) -> list[Route]:
    """Routing rules in evaluation order."""
    rows = _config_rows(spark, data_dir, "feed_routes")
    return sorted((Route(r.rule_no, r.pattern, r.config_file, r.job_name, r.target_db) for r in rows),
                  key=lambda x: x.rule_no)

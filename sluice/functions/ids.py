"""Document ids for the primary entity of a market.

An id is the market prefix followed by a suffix derived from the record's
lineage (file and position), so a rerun of the same load produces the same
ids and retries of a failed task agree. The suffix carries 128 bits of a
SHA-256 digest, which keeps collisions negligible even across billions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_prefix(country: str, owner: str, language: str | None, multilanguage: bool | None,
              id_prefix_: str | None) -> str:
    """``<country>_[<language>_]<owner>_[prefix]``; the language part only for multilanguage markets."""
    lang = ((language or "") + "_") if multilanguage else ""
    return f"{country}_{lang}{owner}_{id_prefix_ or ''}"


def lineage_suffix(*parts: Column) -> Column:
    """32 hex characters from the SHA-256 of the lineage columns."""
    text = F.concat_ws("#", *[p.cast("string") for p in parts])
    return F.substring(F.sha2(text, 256), 1, 32)


def document_id(prefix: str | Column, *lineage: Column, random: bool = False) -> Column:
    """Prefix plus a rerun-stable lineage suffix, or (``random=True``) a random UUID.

    Random ids differ between reruns and between retries of a failed task, so
    they suit only loads whose output is written once and never recomputed.
    """
    p = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(p, F.uuid() if random else lineage_suffix(*lineage))

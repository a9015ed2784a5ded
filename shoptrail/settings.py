"""Configuration for a shop and reporting period."""

from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_PAGE = "https://shop.quillmere.example/"


class InvalidInputError(ValueError):
    """Raised when a job's settings or input fail validation, before any output is written."""


def parse_shard_date(shard: str) -> date:
    """Parse a daily shard name in YYYYMMDD format into a date."""
    if len(shard) == 8 and shard.isdigit():
        with suppress(ValueError):
            return date.fromisoformat(shard)
    raise InvalidInputError(f"a daily shard is a date written YYYYMMDD, got {shard!r}")


@dataclass(frozen=True)
class ShardRange:
    """An inclusive range of daily shards from `first` to `last`."""

    first: str = "20201101"
    last: str = "20210131"

    def __post_init__(self) -> None:
        if parse_shard_date(self.first) > parse_shard_date(self.last):
            raise InvalidInputError(
                f"reversed shard range: {self.first} is after {self.last}"
            )

    def contains(self) -> Column:
        """Return a filter predicate for the range. String comparison excludes intraday shards."""
        return F.col("shard").between(self.first, self.last)


@dataclass(frozen=True)
class Settings:
    """Parameters for the journey table and its downstream jobs.

    Attributes:
        shards: The reporting period.
        listing_title: Case-insensitive title substring for home, listing and search pages.
        product_url: Case-insensitive URL substring for product pages.
        home_page: The home page URL, which is also the prefix of all the shop's page URLs.
        strict: Fail if an event has duplicate entries for a requested parameter, instead of using
            the first entry.
        user_scoped: Key sessions by visitor and session id, so that visitors with colliding
            session ids do not share labels, attributes and revenue.
        cutoff: Train/test split date (UTC). Models train on earlier data and are tested on the rest.
    """

    shards: ShardRange = ShardRange()
    listing_title: str = "quillmere store"
    product_url: str = "quillmere+range"
    home_page: str = HOME_PAGE
    strict: bool = False
    user_scoped: bool = False
    cutoff: date = date(2021, 1, 1)


DEFAULTS = Settings()

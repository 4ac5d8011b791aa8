"""Row filters and column removal on raw order exports.

All of them are narrow transformations: Spark pushes the predicates into
the Parquet scan and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.feeds import INSTA, QUERO, Feed
from fornada.sources.schemas import INSTA_PRIVATE_EXPORT_COLUMNS


def valid_orders(df: DataFrame, feed: Feed) -> DataFrame:
    """Rows of valid orders of ``feed`` (no dedup)."""
    return df.filter(feed.valid())


def valid_orders_insta(df: DataFrame) -> DataFrame:
    """Platform-one rows without a cancellation code (code 0 cancels too)."""
    return valid_orders(df, INSTA)


def valid_orders_quero(df: DataFrame) -> DataFrame:
    """Platform-two rows whose status is exactly ``ENTREGUE``."""
    return valid_orders(df, QUERO)


def channel_orders(df: DataFrame, feed: Feed, codes: Iterable[int] | None = None) -> DataFrame:
    """Valid orders of the given channel codes (all of the feed's channels by default)."""
    codes = list(feed.channels.values()) if codes is None else list(codes)
    return df.filter(feed.valid() & F.col(feed.channel).isin(codes))


def orders_by_customer_type(df: DataFrame, feed: Feed = INSTA) -> DataFrame:
    """Rows of new or returning customers, valid or not, with ``customer_type``.

    Platform one reads its first-order flag (1 new, 0 returning; other
    values and nulls are left out). Platform two has no flag, so it is
    derived from the customer's earlier delivered orders (0 new, more
    returning, null left out).
    """
    if feed is INSTA:
        flag = F.col("client_first_order")
        kind = F.when(flag == 1, F.lit("new")).when(flag == 0, F.lit("returning"))
    else:
        earlier = F.col("usuarioQtdPedidosEntreguesPlace")
        kind = F.when(earlier == 0, F.lit("new")).when(earlier > 0, F.lit("returning"))
    return df.withColumn("customer_type", kind).filter(F.col("customer_type").isNotNull())


def drop_private_columns(df: DataFrame, columns: Iterable[str] = INSTA_PRIVATE_EXPORT_COLUMNS) -> DataFrame:
    """Remove personal and provider columns; names that are absent are ignored."""
    return df.drop(*columns)

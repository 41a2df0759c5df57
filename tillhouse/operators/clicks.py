"""Ad clicks: parsing, the fraud rule, counts and rankings.

Clicks are judged in batches, the five-second slots of their arrival time. A user is banned for good
after the first batch by whose end they have clicked one ad ``threshold`` times on one click date.
That batch still counts in full. A batch is named by its end, ``batch_end``.

Until a user is banned all their clicks are accepted, so the ban can be found from unfiltered
counts. Any number of batches can therefore be judged at once, with the same outcome as one by one.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.periods import interval_seconds, tumbling_window_end
from tillhouse.functions.sums import total
from tillhouse.functions.text import as_integer
from tillhouse.operators.grouping import union_by_name, top_per_group

BATCH_SECONDS = 5
BAN_THRESHOLD = 5
TOP_ADS = 3

USER_AD_KEYS = ("click_date", "user_id", "ad_id")
LOCATION_AD_KEYS = ("click_date", "province", "city", "ad_id")

_CLICK_FIELDS = ("province", "city", "user_id", "ad_id")


def split_click_lines(lines: DataFrame) -> DataFrame:
    """Split ``yyyyMMddHHmm province city user ad`` lines, keeping every row and column.

    ``click_minute`` and ``click_date`` are null exactly where a line is malformed: it has fewer
    than five pieces, an empty one, or no real minute. Further pieces are ignored.
    """
    pieces = F.col("pieces")
    stamp = F.get(pieces, 0)
    well_formed = (
        (F.size(pieces) == 5)
        & ~F.array_contains(pieces, "")
        & stamp.rlike(r"\A(?!0000)[0-9]{12}\z")
    )
    clock = (
        stamp.substr(start, length).try_cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2))
    )
    minute = F.when(well_formed, F.try_make_timestamp_ntz(*clock, F.lit(0)))
    named = (
        F.get(pieces, index).alias(name)
        for index, name in enumerate(_CLICK_FIELDS, start=1)
    )
    # Behind a generator each line is split once; a projection would be copied into later filters.
    return (
        lines.withColumn("pieces", F.slice(F.split("line", " ", 6), 1, 5))
        .select(
            *lines.columns,
            F.inline(F.array(F.struct(minute.alias("click_minute"), *named))),
        )
        .withColumn("click_date", F.to_date("click_minute"))
    )


def parse_clicks(lines: DataFrame) -> DataFrame:
    """The well-formed clicks as typed rows; users and ads stay text."""
    clicks = split_click_lines(lines).filter(F.col("click_minute").isNotNull())
    return clicks.select(
        "msg_id", "received_at", "click_minute", "click_date", *_CLICK_FIELDS
    )


def batch_end() -> Column:
    """The end of the batch that a click arrived in."""
    return tumbling_window_end("received_at", BATCH_SECONDS).alias("batch_end")


def count_clicks(clicks: DataFrame, *keys: Column | str) -> DataFrame:
    """The ``click_count`` of each key. On a stream, these are running totals."""
    return clicks.groupBy(*keys).agg(F.count("*").alias("click_count"))


def detect_new_bans(
    blacklist: DataFrame,
    earlier_counts: DataFrame,
    batch_counts: DataFrame,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """The users that some batches add to the ``blacklist``: each once, with ``banned_at``.

    ``earlier_counts`` holds the clicks accepted so far per date, user and ad, and ``batch_counts``
    the new clicks per ``batch_end`` as well.
    """
    counts = _running_counts(union_by_name(earlier_counts, batch_counts))
    reached = counts.filter((F.col("so_far") >= threshold) & F.isnotnull("batch_end"))
    bans = reached.groupBy("user_id").agg(F.min("batch_end").alias("banned_at"))
    return bans.join(blacklist, "user_id", "left_anti")


def find_externally_banned_batches(
    clicks: DataFrame, outside_bans: DataFrame
) -> DataFrame:
    """Each ``user_id`` and ``batch_end`` of ``clicks`` whose batch began under an outside ban.

    A ban runs from ``banned_from`` to just before ``banned_until``; null leaves that end open.
    """
    start = F.col("batch_end") - interval_seconds(BATCH_SECONDS)
    has_begun = F.isnull("banned_from") | (F.col("banned_from") <= start)
    goes_on = F.isnull("banned_until") | (start < F.col("banned_until"))
    banned_id = F.col("user_id").cast("string").alias("banned_id")
    bans = outside_bans.select(banned_id, "banned_from", "banned_until")
    slots = clicks.select("user_id", "batch_end").distinct()
    return slots.join(
        bans, (F.col("user_id") == F.col("banned_id")) & has_begun & goes_on, "semi"
    )


def click_outcomes(
    counts: DataFrame, blacklist: DataFrame, barred: DataFrame
) -> DataFrame:
    """Split each user's ``click_count`` by outcome. Where both bans refuse, it is the rule's."""
    outcome = (
        F.when(F.col("batch_end") > F.col("banned_at"), "refused_by_rule")
        .when(F.col("is_barred"), "refused_outside")
        .otherwise("accepted_clicks")
    )
    figures = (
        total(F.when(outcome == name, F.col("click_count"))).alias(name)
        for name in ("accepted_clicks", "refused_outside", "refused_by_rule")
    )
    return (
        counts.groupBy("user_id", "batch_end")
        .agg(F.sum("click_count").alias("click_count"))
        .join(
            barred.withColumn("is_barred", F.lit(True)),
            ["user_id", "batch_end"],
            "left",
        )
        .join(blacklist, "user_id", "left")
        .groupBy("user_id")
        .agg(*figures)
    )


def filter_unbanned_clicks(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Keep the rows whose user was not yet banned when their batch began."""
    bans = blacklist.withColumnRenamed("user_id", "banned_id")
    refused = (F.col("user_id") == F.col("banned_id")) & (
        F.col("batch_end") > F.col("banned_at")
    )
    return clicks.join(bans, refused, "left_anti")


def province_top_ads(
    place_counts: DataFrame,
    size: int = TOP_ADS,
    measure: Literal["clicks", "cities"] = "clicks",
) -> DataFrame:
    """Each province's leading ads per day, by clicks or by the number of cities that clicked."""
    figure = {"clicks": F.sum("click_count"), "cities": F.count("*")}[measure]
    ads = place_counts.groupBy("click_date", "province", "ad_id").agg(
        figure.alias("click_count")
    )
    return top_per_group(
        ads, ["click_date", "province"], [F.desc("click_count"), "ad_id"], size
    )


def replay_thresholds(
    clicks: DataFrame, orders: DataFrame, thresholds: Sequence[int] = (3, 5, 10, 20)
) -> DataFrame:
    """What each threshold would have done: users and real buyers banned, clicks kept and refused.

    All thresholds share one pass over the clicks.
    """
    user = Window.partitionBy("user_id").orderBy("batch_end")
    peak_before = F.max("peak").over(user.rowsBetween(Window.unboundedPreceding, -1))
    users = (
        _running_counts(
            clicks.select(*USER_AD_KEYS, batch_end(), F.lit(1).alias("click_count"))
        )
        .groupBy("user_id", "batch_end")
        .agg(F.sum("click_count").alias("clicks"), F.max("so_far").alias("peak"))
        .withColumn("peak_before", peak_before)
        .groupBy("user_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.max("peak").alias("peak"),
            *(
                total(F.when(F.col("peak_before") >= limit, F.col("clicks"))).alias(
                    f"over_{limit}"
                )
                for limit in thresholds
            ),
        )
    )
    buyers = orders.select(F.col("user_id").cast("string").alias("buyer")).distinct()
    # Visitors have no account number. They keep their own text, or all would meet under null.
    account = F.coalesce(
        as_integer("user_id").cast("string"), F.concat(F.lit("?"), "user_id")
    )

    def outcome(limit: int) -> Column:
        banned = F.col("peak") >= limit
        refused = total(f"over_{limit}")
        return F.struct(
            F.lit(limit).alias("threshold"),
            F.count_if(banned).alias("banned_users"),
            F.count_if(banned & F.col("buyer").isNotNull()).alias("banned_buyers"),
            (total("clicks") - refused).alias("accepted_clicks"),
            refused.alias("refused_clicks"),
        )

    return (
        users.join(buyers, account == F.col("buyer"), "left")
        .agg(F.array(*map(outcome, thresholds)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def _running_counts(counts: DataFrame) -> DataFrame:
    """Add up ``click_count`` batch by batch; rows without a batch come first.

    Clicks are merged per batch before the window, so a robot gives it one row every five seconds
    however fast it clicks.
    """
    in_order = Window.partitionBy(*USER_AD_KEYS).orderBy("batch_end")
    return (
        counts.groupBy(*USER_AD_KEYS, "batch_end")
        .agg(F.sum("click_count").alias("click_count"))
        .withColumn("so_far", F.sum("click_count").over(in_order))
    )

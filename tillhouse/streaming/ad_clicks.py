"""Streaming ad click jobs with an automatically updated fraud blacklist.

Input must arrive in ``received_at`` order. The ban rule is documented in
:mod:`tillhouse.operators.clicks` and is independent of micro-batch boundaries. Each batch looks up
and writes only the keys affected by its clicks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.periods import interval_seconds
from tillhouse.functions.sums import total
from tillhouse.operators import clicks
from tillhouse.operators.clicks import BAN_THRESHOLD, LOCATION_AD_KEYS, USER_AD_KEYS
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.day_table import DatePartitionedTable, unshuffled
from tillhouse.sources.folders import Folder, cached, create_empty_df
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.targets import Target
from tillhouse.sources.versioned_table import VersionedTable
from tillhouse.streaming.click_trend import ClickTrend
from tillhouse.streaming.runner import start_foreach_batch

# Schemas of the tables published by AdClickJob.
AD_TABLE_SCHEMAS = {
    "ad_blacklist": "user_id string, banned_at timestamp_ntz",
    "ad_user_counts": "click_date date, user_id string, ad_id string, click_count bigint",
    "ad_running_counts": """
        click_date date, province string, city string, ad_id string, click_count bigint""",
    "ad_province_top": """
        click_date date, province string, rank int, ad_id string, click_count bigint""",
    "ad_click_trend": "click_minute timestamp_ntz, ad_id string, click_count bigint",
}
# Externally managed bans. A null timestamp leaves that end of the interval unbounded.
EXTERNAL_BANS_SCHEMA = (
    "user_id string, banned_from timestamp_ntz, banned_until timestamp_ntz"
)

# Returns the current external bans on each call.
BanSource = Callable[[], DataFrame]

_PROVINCE_KEYS = ("click_date", "province")
_PROVINCE_AD_KEYS = (*_PROVINCE_KEYS, "ad_id")
_BANNED_USERS_SCHEMA = "user_id string, batch_end timestamp_ntz"
_OUTCOMES_SCHEMA = "user_id string, accepted_clicks bigint, refused_outside bigint, refused_by_rule bigint"
_ACCEPTED_CLICKS_SCHEMA = """
    msg_id bigint, click_date date, province string, city string, user_id string, ad_id string,
    dt date, batch bigint"""


def create_folder_ban_source(folder: Folder) -> BanSource:
    """Create a ban source from Parquet files, which may be added or removed while a job runs."""
    return lambda: folder.spark.read.schema(EXTERNAL_BANS_SCHEMA).parquet(folder.path)


@dataclass(frozen=True)
class EvaluatedBatch:
    """A micro-batch whose new bans have already been written to the blacklist."""

    number: int
    lines: DataFrame
    # Counts by minute, user, ad, location and five-second window; malformed lines have a null date.
    tallies: DataFrame
    # Rule-based bans for the batch's users, and their windows that started under an external ban.
    blacklist: DataFrame
    barred: DataFrame
    # Counts of the clicks not rejected by either type of ban.
    accepted: DataFrame


class BlacklistProcessor:
    """Maintains the ``blacklist`` and the ``user_counts`` of accepted clicks it is derived from.

    External bans (``outside_bans``) are read-only and reloaded for every batch. Clicks they reject
    do not count towards the ban threshold.
    """

    def __init__(
        self,
        folder: Folder,
        threshold: int = BAN_THRESHOLD,
        *,
        outside_bans: BanSource | None = None,
    ) -> None:
        if threshold < 1:
            raise ValueError(f"the ban threshold must be at least 1, not {threshold}")
        self.folder = folder
        self.threshold = threshold
        self.outside_bans = outside_bans
        self._published: dict[str, KeyedTable] = {}
        self._barred = VersionedTable(folder / "barred_slots", _BANNED_USERS_SCHEMA)
        self._open_tables()

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the click log stream."""
        return start_foreach_batch(lines, self.process, self.folder, every)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Evaluate a micro-batch against the table state as of the previous batch."""
        # Pre-aggregate before any shuffle by user to reduce skew from bot traffic.
        keys = (*USER_AD_KEYS, "province", "city", "click_minute", clicks.batch_end())
        with cached(
            clicks.count_clicks(clicks.split_click_lines(lines), *keys)
        ) as counts:
            valid_counts = counts.filter(F.isnotnull("click_date"))
            banned_windows, existing_bans, previous_counts = run_concurrently(
                self.folder.spark,
                lambda: self._barred_slots(valid_counts, batch_id),
                lambda: self.blacklist.look_up(valid_counts, before=batch_id),
                lambda: self.user_counts.look_up(valid_counts, before=batch_id),
            )
            eligible = valid_counts.join(
                banned_windows, banned_windows.columns, "left_anti"
            )
            self.blacklist.put(
                clicks.detect_new_bans(
                    existing_bans, previous_counts, eligible, self.threshold
                ),
                batch_id,
            )
            blacklist = existing_bans.union(self.blacklist.changes(batch_id))
            with cached(clicks.filter_unbanned_clicks(eligible, blacklist)) as accepted:
                self._follow_up(
                    EvaluatedBatch(
                        batch_id, lines, counts, blacklist, banned_windows, accepted
                    )
                )

    def _open_tables(self) -> None:
        """Initialize tables. Extend this to add more, and ``_follow_up`` to populate them."""
        self.blacklist = self._table("ad_blacklist", ("user_id",))
        self.user_counts = self._table("ad_user_counts", USER_AD_KEYS)

    def _follow_up(self, batch: EvaluatedBatch) -> None:
        self.user_counts.add(batch.accepted, batch.number)

    def _barred_slots(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Return externally banned windows, persisted per batch so replays ignore ban changes."""
        if self.outside_bans is None:
            return create_empty_df(self.folder.spark, self._barred.schema)
        self._barred.write(
            clicks.find_externally_banned_batches(counts, self.outside_bans()), batch_id
        )
        return self._barred.read(before=batch_id + 1)

    def _together(
        self, batch: EvaluatedBatch, *steps: Callable[[EvaluatedBatch], None]
    ) -> None:
        run_concurrently(self.folder.spark, *(partial(step, batch) for step in steps))

    def _table(
        self, name: str, keys: Sequence[str], found_by: Sequence[str] = ()
    ) -> KeyedTable:
        self._published[name] = KeyedTable(
            self.folder / name, AD_TABLE_SCHEMAS[name], keys, found_by
        )
        return self._published[name]


class ClickFilter(BlacklistProcessor):
    """Applies the blacklist and writes accepted clicks, partitioned by arrival date and batch."""

    def accepted_clicks(self) -> DataFrame:
        """Return all clicks accepted so far."""
        return self._passed.read().drop("dt", "batch")

    def _open_tables(self) -> None:
        super()._open_tables()
        output = self.folder / "accepted"
        self._passed = DatePartitionedTable(
            output, _ACCEPTED_CLICKS_SCHEMA, ("dt", "batch"), unshuffled
        )

    def _follow_up(self, batch: EvaluatedBatch) -> None:
        self._together(batch, super()._follow_up, self._pass_on)

    def _pass_on(self, batch: EvaluatedBatch) -> None:
        parsed = clicks.parse_clicks(batch.lines).select("*", clicks.batch_end())
        eligible = parsed.join(batch.barred, batch.barred.columns, "left_anti")
        accepted = clicks.filter_unbanned_clicks(eligible, batch.blacklist)
        partition_cols = {"dt": F.to_date("received_at"), "batch": F.lit(batch.number)}
        self._passed.replace_present(accepted.withColumns(partition_cols))


class ClickAudit(BlacklistProcessor):
    """Applies the blacklist and counts accepted clicks and rejected clicks by ban type."""

    def outcomes(self) -> DataFrame:
        """Return each user's click counts by outcome and their rule-based ban time, if any."""
        return self._outcomes.read().join(self.blacklist.read(), "user_id", "left")

    def _open_tables(self) -> None:
        super()._open_tables()
        self._outcomes = KeyedTable(
            self.folder / "outcomes", _OUTCOMES_SCHEMA, ["user_id"]
        )

    def _follow_up(self, batch: EvaluatedBatch) -> None:
        self._together(batch, super()._follow_up, self._account)

    def _account(self, batch: EvaluatedBatch) -> None:
        valid_counts = batch.tallies.filter(F.isnotnull("click_date"))
        outcomes = clicks.click_outcomes(valid_counts, batch.blacklist, batch.barred)
        self._outcomes.add(outcomes, batch.number)


class AdRanking(BlacklistProcessor):
    """Applies the blacklist and keeps ``running_counts`` by location and ``top_ads`` by province."""

    def _open_tables(self) -> None:
        super()._open_tables()
        self.running_counts = self._table(
            "ad_running_counts", LOCATION_AD_KEYS, found_by=_PROVINCE_AD_KEYS
        )
        self.top_ads = self._table(
            "ad_province_top", (*_PROVINCE_KEYS, "rank"), found_by=_PROVINCE_KEYS
        )

    def _follow_up(self, batch: EvaluatedBatch) -> None:
        self._together(batch, super()._follow_up, self._rank_ads)

    def _rank_ads(self, batch: EvaluatedBatch) -> None:
        """Re-rank only the previous top ads and this batch's ads, since counts never decrease."""
        self.running_counts.add(batch.accepted, batch.number)
        updated_counts = self.running_counts.changes(batch.number)
        clicked_ads, previous_top_ads = run_concurrently(
            self.folder.spark,
            lambda: self.running_counts.look_up(
                updated_counts, before=batch.number + 1
            ),
            lambda: self.top_ads.look_up(updated_counts, before=batch.number),
        )
        unchanged_ads = previous_top_ads.join(
            updated_counts, list(_PROVINCE_AD_KEYS), "left_anti"
        )
        ranking = clicks.province_top_ads(
            clicked_ads.unionByName(unchanged_ads, allowMissingColumns=True)
        )
        self.top_ads.put(ranking, batch.number)


class AdClickJob(AdRanking):
    """The full streaming job: ad rankings, the ``last_hour`` trend and a ``malformed`` line count.

    With a ``target``, each batch also publishes its changed rows to the target tables listed in
    ``AD_TABLE_SCHEMAS``. Rows contain totals rather than deltas, so publishing is idempotent.
    """

    def __init__(
        self,
        folder: Folder,
        threshold: int = BAN_THRESHOLD,
        target: Target | None = None,
        *,
        outside_bans: BanSource | None = None,
    ) -> None:
        super().__init__(folder, threshold, outside_bans=outside_bans)
        self.target = target
        self.last_hour = ClickTrend(folder / "last_hour")
        self.malformed = VersionedTable(folder / "malformed", "line_count bigint")

    def _follow_up(self, batch: EvaluatedBatch) -> None:
        self._together(
            batch, super()._follow_up, self._move_trend, self._count_malformed
        )
        if self.target is not None:
            map_concurrently(
                self.folder.spark, partial(self._publish, batch), AD_TABLE_SCHEMAS
            )

    def _move_trend(self, batch: EvaluatedBatch) -> None:
        # Each window fits in one slide interval, so its start can be used as the arrival time.
        window_start = F.col("batch_end") - interval_seconds(clicks.BATCH_SECONDS)
        counts = batch.tallies.withColumn("received_at", window_start)
        self.last_hour.advance(counts, counts.select("received_at"), batch.number)

    def _count_malformed(self, batch: EvaluatedBatch) -> None:
        malformed_counts = batch.tallies.filter(F.isnull("click_date")).select(
            "click_count"
        )
        counts = self.malformed.read(before=batch.number).union(malformed_counts)
        self.malformed.write(
            counts.agg(total("line_count").alias("line_count")), batch.number
        )

    def _publish(self, batch: EvaluatedBatch, name: str) -> None:
        if table := self._published.get(name):
            self.target.upsert(name, table.changes(batch.number), table.keys)
        else:
            self.target.replace(name, self.last_hour.trend.read())

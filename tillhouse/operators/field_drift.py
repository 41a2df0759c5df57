"""Detect schema drift between the fields each app version sends and those event tables read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sums import total
from tillhouse.operators.events import get_expected_keys
from tillhouse.operators.grouping import union_by_name, salted_left_join
from tillhouse.sources.folders import materialize
from tillhouse.sources.schemas import EVENT_FIELDS

_GROUP_KEYS = ("version_name", "event_name")


def detect_field_drift(events: DataFrame) -> DataFrame:
    """Return the ``status`` of each expected or observed field, per app version and event name.

    ``events`` lists the ``keys`` present in each event. A field is ``unexpected`` if the event's
    table does not read it. Otherwise it is ``missing``, ``partial`` or ``complete`` when present
    in none, some or all of the events, respectively.
    """
    # Add a null sentinel field to every event so that events are counted in the same pass.
    keys_with_sentinel = F.array_union(
        F.coalesce("keys", F.array()), F.array(F.lit(None))
    )
    counts = materialize(
        events.select(
            *_GROUP_KEYS, F.explode(keys_with_sentinel).alias("field_name"), "dt"
        )
        .groupBy(*_GROUP_KEYS, "field_name")
        .agg(
            F.count("*").alias("n"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        ),
        "field-counts",
    )
    event_counts = counts.filter(F.isnull("field_name")).select(
        *_GROUP_KEYS, F.col("n").alias("event_count")
    )
    expected_fields = event_counts.select(
        *_GROUP_KEYS, F.explode(_expected_keys()).alias("field_name")
    )
    field_stats = (
        union_by_name(counts.dropna(subset="field_name"), expected_fields)
        .groupBy(*_GROUP_KEYS, "field_name")
        .agg(
            total("n").alias("carried_count"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
        )
    )
    status = (
        F.when(~F.array_contains(_expected_keys(), F.col("field_name")), "unexpected")
        .when(F.col("carried_count") == 0, "missing")
        .when(F.col("carried_count") < F.col("event_count"), "partial")
        .otherwise("complete")
    )
    metrics = (
        "event_count",
        "carried_count",
        "first_dt",
        "last_dt",
        status.alias("status"),
    )
    return salted_left_join(
        field_stats, event_counts, _GROUP_KEYS, "field_name"
    ).select(*_GROUP_KEYS, "field_name", *metrics)


def _expected_keys() -> Column:
    keys_per_event = (
        F.when(F.col("event_name") == name, F.lit(get_expected_keys(name)))
        for name in EVENT_FIELDS
    )
    return F.coalesce(*keys_per_event, F.array())

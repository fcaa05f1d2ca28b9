"""Build station catalog upserts from landed station responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from hazeline.functions.json_fields import (
    json_array,
    json_as_text,
    json_integer,
    json_number,
    json_string,
)
from hazeline.functions.times import iso_utc
from hazeline.operators.responses import SENSORS_PATH, STATION_SOURCE, with_parsed_body


def extract_station_updates(payloads: DataFrame) -> DataFrame:
    """Parse each station's latest response with a sensors array into a catalog row.

    Fields missing from the response are null.
    """
    is_station_response = (col("source") == STATION_SOURCE) & col(
        "location_id"
    ).isNotNull()
    document = col("document")
    sensors = json_array(document, SENSORS_PATH)
    parameter_ids = transform(
        sensors, lambda sensor: json_integer(sensor, "$.parameter.id", "int")
    )
    update = struct(
        json_string(document, "$.results[0].name").alias("name"),
        json_number(document, "$.results[0].coordinates.latitude", "double").alias(
            "latitude"
        ),
        json_number(document, "$.results[0].coordinates.longitude", "double").alias(
            "longitude"
        ),
        sort_array(array_distinct(array_compact(parameter_ids))).alias("parameter_ids"),
        iso_utc(json_as_text(document, "$.results[0].datetimeLast.utc")).alias(
            "last_seen_utc"
        ),
    )
    valid_update = explode(when(sensors.isNotNull(), array(update))).alias("update")
    updates = with_parsed_body(payloads.where(is_station_response)).select(
        "location_id", "payload_id", valid_update
    )
    latest_updates = updates.groupBy("location_id").agg(
        max_by("update", "payload_id").alias("update")
    )
    return latest_updates.select("location_id", "update.*")


def apply_updates(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog rows to upsert, each with an ``outcome`` of inserted or updated.

    Null fields in an update keep their existing values, and ``last_seen_utc`` never decreases.
    """
    old = catalog.alias("old")
    new = updates.alias("new")
    joined = new.join(old, col("new.location_id") == col("old.location_id"), "left")
    update_columns = ("name", "latitude", "longitude", "parameter_ids")
    return joined.select(
        "new.location_id",
        *(
            coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in update_columns
        ),
        greatest("new.last_seen_utc", "old.last_seen_utc").alias("last_seen_utc"),
        when(col("old.location_id").isNull(), "inserted")
        .otherwise("updated")
        .alias("outcome"),
    )

"""Linking devices into persons through shared id cards.

Devices and well-formed (id18) id cards form a bipartite graph; an edge
joins a device and an id card that appear on the same customer row. Its
connected components are found by ``admart.operators.components`` in a number
of rounds that grows with the logarithm of the longest chain, and each is
labelled with its smallest device id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.functions import idcard_class
from admart.model import CHANNEL_KEY, DAY
from admart.operators.components import connected_components


def identity_edges(customer_detail: DataFrame) -> DataFrame:
    """Distinct (device, id18 id card) pairs of customer rows."""
    return (
        customer_detail.where(F.col("device_num").isNotNull() & (idcard_class("idcard") == "id18"))
        .select("device_num", "idcard")
        .distinct()
    )


def device_components(customer_detail: DataFrame) -> DataFrame:
    """One row per customer device: its component id and the component's device and id-card counts.

    A device without a well-formed id card is a component of its own.
    """
    # Devices sort before id cards, so a component is named after its smallest device.
    edges = identity_edges(customer_detail).select(F.concat(F.lit("0"), "device_num"), F.concat(F.lit("1"), "idcard"))
    found = connected_components(edges)
    nodes = found.union(found.select("component", "component").distinct()).distinct()
    is_device = F.col("node").startswith("0")
    sizes = nodes.groupBy("component").agg(
        F.count_if(is_device).alias("component_devices"), F.count_if(~is_device).alias("component_idcards")
    )
    linked = nodes.where(is_device).join(sizes, "component").select(
        F.substring("node", 2, 1 << 30).alias("device_num"), F.substring("component", 2, 1 << 30).alias("component_id"),
        "component_devices", "component_idcards",
    )
    devices = customer_detail.where(F.col("device_num").isNotNull()).select("device_num").distinct()
    return devices.join(linked, "device_num", "left").select(
        "device_num",
        F.coalesce("component_id", "device_num").alias("component_id"),
        F.coalesce("component_devices", F.lit(1)).cast("long").alias("component_devices"),
        F.coalesce("component_idcards", F.lit(0)).cast("long").alias("component_idcards"),
    )


def persons_by_channel(customer_detail: DataFrame, components: DataFrame) -> DataFrame:
    """Distinct devices and distinct persons (device components) per day and channel key."""
    rows = customer_detail.where(F.col("device_num").isNotNull()).select(DAY, *CHANNEL_KEY, "device_num").distinct()
    joined = rows.join(components.select("device_num", "component_id"), "device_num", "left")
    return joined.groupBy(DAY, *CHANNEL_KEY).agg(
        F.count_distinct("device_num").alias("devices"),
        F.count_distinct("component_id").alias("persons"),
    )
